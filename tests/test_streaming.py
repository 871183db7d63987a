"""Streamed tables equal their batch jobs: with late rows, copies re-sent in later
batches, a stop and restart, and a micro-batch replayed after a failure."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.order import seeded_uniform
from quarry.plans import inputs, search, sensor
from quarry.streaming import panel as SP
from quarry.streaming import search_rates as SR
from quarry.streaming.compaction import fold_stream_logs
from tests.oracle import rows_equal


def _same(a, b, key):
    got = sorted(a.collect(), key=lambda r: tuple(str(r[k]) for k in key))
    want = sorted(b.collect(), key=lambda r: tuple(str(r[k]) for k in key))
    assert a.columns == b.columns
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(list(g), list(w))]
    assert not bad, bad[:3]


def _chunks(df, parts, seed):
    """Split every row into ``parts`` seeded groups (each group spans all dates, so later
    files carry readings of days already seen), plus a re-sent copy of about a tenth of
    the rows."""
    u = seeded_uniform(seed, *df.columns)
    groups = [df.filter((u >= i / parts) & (u < (i + 1) / parts)) for i in range(parts)]
    resent = df.filter(seeded_uniform(seed + 1, *df.columns) < 0.1)
    return groups + [resent]


def _write_source(chunks, folder):
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="quarry-stream-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streamed_panel_equals_batch_panel_after_restart(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    spec = inputs.panel_spec(spark, base)
    chunks = _chunks(inputs.sensor_readings(spark, base), 4, 11)
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    _write_source(chunks[:2], src)
    SP.start_panel_stream(SP.read_readings_stream(spark, src, 1), spec, state).awaitTermination()
    _write_source(chunks[2:], src)
    SP.start_panel_stream(SP.read_readings_stream(spark, src, 1), spec, state).awaitTermination()
    _same(SP.panel_table(spark, state, spec), sensor.daily_panel(spark, base), ["id", "date"])
    raw = inputs.sensor_readings(spark, base)
    bad = raw.filter(F.col("row_no").isin([r[0] for r in SP.quarantine_table(spark, state).select("row_no").collect()]))
    assert bad.filter(F.col("value").rlike(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$")).count() == 0


def test_replayed_batch_does_not_double_count(spark, sf001, scratch):
    spec = inputs.panel_spec(spark, sf001)
    chunks = _chunks(inputs.sensor_readings(spark, sf001), 3, 5)
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    _write_source(chunks, src)
    SP.start_panel_stream(SP.read_readings_stream(spark, src, 1), spec, state).awaitTermination()
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # as if the application died after the sink wrote the batch but before it committed
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    SP.start_panel_stream(SP.read_readings_stream(spark, src, 1), spec, state).awaitTermination()
    _same(SP.panel_table(spark, state, spec), sensor.daily_panel(spark, sf001), ["id", "date"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streamed_rates_equal_batch_rates_after_restart(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    chunks = _chunks(inputs.impressions(spark, base), 3, 3)
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    _write_source(chunks[:1], src)
    SR.start_rates_stream(SR.read_impressions_stream(spark, src, 1), state).awaitTermination()
    _write_source(chunks[1:], src)
    SR.start_rates_stream(SR.read_impressions_stream(spark, src, 1), state).awaitTermination()
    _same(SR.rates_table(spark, state), search.daily_click_booking_rates(spark, base), ["search_date"])


def test_registered_stream_jobs_read_the_whole_table(spark, sf001):
    _same(SP.streaming_daily_panel(spark, sf001), sensor.daily_panel(spark, sf001), ["id", "date"])
    _same(SR.streaming_search_rates(spark, sf001), search.daily_click_booking_rates(spark, sf001), ["search_date"])


def test_small_files_share_a_batch_and_each_date_has_one_result_file(spark, sf0001, scratch):
    src = {name: os.path.join(scratch, name) for name in ("sensor_readings.parquet", "impressions.parquet")}
    _write_source(_chunks(inputs.sensor_readings(spark, sf0001), 3, 7), src["sensor_readings.parquet"])
    _write_source(_chunks(inputs.impressions(spark, sf0001), 3, 7), src["impressions.parquet"])
    shutil.copy(os.path.join(sf0001, "variable_domains.parquet"), scratch)
    for job, batch_job, key in ((SP.streaming_daily_panel, sensor.daily_panel, ["id", "date"]),
                                (SR.streaming_search_rates, search.daily_click_booking_rates, ["search_date"])):
        state = os.path.join(scratch, job.__name__)
        _same(job(spark, scratch, state), batch_job(spark, sf0001), key)
        assert [n for n in os.listdir(os.path.join(state, "checkpoint", "commits")) if n.isdigit()] == ["0"]
        files = [f for _, _, names in os.walk(os.path.join(state, "result")) for f in names if f.endswith(".parquet")]
        assert len(files) == len({r[key[-1]] for r in batch_job(spark, sf0001).collect()})


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_streams_go_on_after_their_logs_are_folded(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    spec = inputs.panel_spec(spark, base)
    states = [os.path.join(scratch, name) for name in ("panel", "rates")]

    def take_in(i):
        for table, name in ((inputs.sensor_readings, "readings"), (inputs.impressions, "impressions")):
            _write_source(_chunks(table(spark, base), 3, 7)[i], os.path.join(scratch, name))
        SP.start_panel_stream(SP.read_readings_stream(spark, os.path.join(scratch, "readings"), 1), spec, states[0]).awaitTermination()
        SR.start_rates_stream(SR.read_impressions_stream(spark, os.path.join(scratch, "impressions"), 1), states[1]).awaitTermination()

    take_in(slice(0, 2))
    before = {(r.log, r.date): r.rows for r in _sizes(spark, spec, states).collect()}
    folded = fold_stream_logs(spark, spec, *states).collect()
    assert {(r.log, r.date): r.rows for r in folded} == before and {r.folders for r in folded} == {1}
    logs = [SP.panel_sink(states[0], spec).log_path(spark), SR.rates_sink(states[1]).log_path(spark)]
    fold_stream_logs(spark, spec, *states)
    assert logs == [SP.panel_sink(states[0], spec).log_path(spark), SR.rates_sink(states[1]).log_path(spark)]
    # a fold that stopped before its end left a part of a log that nothing refers to
    spark.read.parquet(logs[0]).limit(3).write.parquet(os.path.join(states[0], "log-unfinished"))
    take_in(slice(2, 4))
    _same(SP.panel_table(spark, states[0], spec), sensor.daily_panel(spark, base), ["id", "date"])
    _same(SR.rates_table(spark, states[1]), search.daily_click_booking_rates(spark, base), ["search_date"])
    again = fold_stream_logs(spark, spec, *states)
    assert again.where("folders <> 1").count() == 0
    assert again.where("log = 'impressions'").agg(F.sum("rows")).first()[0] == inputs.impressions(spark, base).distinct().count()
    parsed = inputs.parsed_readings(spark, base).where(F.col("variable").isin(spec.names))
    assert again.where("log = 'readings'").agg(F.sum("rows")).first()[0] == parsed.select("id", "time", "variable", "value").distinct().count()


def _sizes(spark, spec, states):
    sinks = (("readings", SP.panel_sink(states[0], spec)), ("impressions", SR.rates_sink(states[1])))
    parts = [sink.log_sizes(spark).select(F.lit(name).alias("log"), F.col(sink.key).alias("date"), "rows") for name, sink in sinks]
    return parts[0].union(parts[1])

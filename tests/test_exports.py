import datetime

import pytest

from quarry.plans import search, search_exports, sensor, sensor_exports
from quarry.sources.tables import read_table, write_table

#: Values invented for the test: quotes, delimiters, line breaks, blanks and look-alikes of null.
VALUES = ['say "hi", you', "two\nlines", "carriage\r\nreturn", "  blanks ", "NaN", "NA", "", "3,5", '"', "é梦🙂", "#7", "\\", '\\"', "null"]


def quoted(text):
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in '",\r\n') else text


def test_export_keeps_every_character(spark, tmp_path):
    when = "2025-03-01 10:00:00.123456"
    lines = [f"{i},{'' if i == 3 else 's'},{when},mood,{quoted(value)}" for i, value in enumerate(VALUES)]
    broken = ["50,s,2025-03-01 10:00:00,mood", f"51,s,{when},mood,1,2", f"x,s,{when},mood,1", "52,s,yesterday,mood,1"]
    for name, part in (("a", lines[:5] + broken[:2]), ("b", lines[5:] + broken[2:]), ("empty", [])):
        (tmp_path / f"{name}.csv").write_bytes("\n".join([",id,time,variable,value", *part, ""]).encode())
    rows, aside = sensor_exports.exported_readings(spark, str(tmp_path))
    got = {row.row_no: row for row in rows.collect()}
    assert {i: row.value for i, row in got.items()} == {i: value or None for i, value in enumerate(VALUES)}
    assert got[3].id == "" and got[0].time == datetime.datetime(2025, 3, 1, 10, 0, 0, 123456)
    assert sorted(row.line for row in aside.collect()) == sorted(broken)


def test_panel_starts_from_csv(spark, sf0001, tmp_path):
    """The table written and read as CSV gives the same panel."""
    table = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    write_table(table, str(tmp_path / "csv"), "csv")
    panel = sensor_exports.panel_from_export(spark, str(tmp_path / "csv"), sf0001)
    assert sorted(map(tuple, panel.collect()), key=lambda r: r[:2]) == sorted(map(tuple, sensor.daily_panel(spark, sf0001).collect()), key=lambda r: r[:2])


def test_csv_tables_survive_a_round_trip(spark, tmp_path):
    table = spark.createDataFrame([(i, value) for i, value in enumerate(VALUES)], "n long, value string")
    write_table(table, str(tmp_path / "t"), "csv")
    back = read_table(spark, str(tmp_path / "t"), table.schema, "csv")
    assert sorted(map(tuple, back.collect())) == [(i, value or None) for i, value in enumerate(VALUES)]


def test_search_exports_go_by_header(spark, tmp_path):
    """Columns in any order, three ways to write null, and broken lines kept whole."""
    names = list(reversed(search_exports.SCORING_IMPRESSIONS.names))
    cells = {"srch_id": "3", "date_time": "2025-03-01 10:00:00.5", "price_usd": "12.5", "prop_id": "9", "comp1_rate": "NULL", "comp2_rate": "NaN"}
    good, bad = (",".join({**cells, "price_usd": price}.get(name, "") for name in names) for price in ("12.5", "ask"))
    (tmp_path / "a.csv").write_text("\n".join([",".join(names), good, bad, good, "1,2", ""]))
    rows, broken = search_exports.exported_table(spark, "scoring_impressions", str(tmp_path))
    for row in rows.collect():
        assert (row.srch_id, row.prop_id, row.price_usd, row.comp1_rate, row.comp2_rate, row.site_id) == (3, 9, 12.5, None, None, None)
    assert rows.count() == 2 and sorted(r.line for r in broken.collect()) == sorted([bad, "1,2"])
    with pytest.raises(ValueError, match="booking_bool"):
        search_exports.exported_table(spark, "impressions", str(tmp_path))


def test_search_jobs_start_from_csv(spark, sf0001, tmp_path):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in search_exports.SCHEMAS}
    for name, table in tables.items():
        write_table(table, str(tmp_path / "csv" / name), "csv")
    search_exports.run_search_csv_ingest(spark, {name: str(tmp_path / "csv" / name) for name in tables}, str(tmp_path / "out"))
    got, want = (sorted(map(tuple, search.click_booking_rates(spark, base).collect()), key=str) for base in (str(tmp_path / "out"), sf0001))
    assert got == want

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from quarry.llm.permutation_index import nearest_vectors, visits
from quarry.llm.pitman_yor import _ASKED, _add_up, _asked, _partitions, draw_tables, score_texts, unpacked
from quarry.llm.quality import fit_quality, fit_trees, score_quality


def test_scores_beat_a_model_without_context(spark):
    pick = np.random.default_rng(2)
    # A made-up language in which each word has three likely successors.
    rows, words = [], [f"w{i}" for i in range(60)]
    for i in range(400):
        at, text = 0, []
        for _ in range(40):
            at = (7 * at + int(pick.integers(1, 4))) % 60
            text.append(words[at])
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, "doc_id % 4 <> 0").collect()
    counts = Counter(word for i, text in rows if i % 4 for word in [*text.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in got:
        tokens = [*rows[row.doc_id][1].split(), None]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (row.doc_id % 4 == 0, 41, 41, total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens))
    held = [row for row in got if row.held_out]
    assert sum(row.score for row in held) / sum(row.n_tokens for row in held) > -0.6  # three choices: -0.48
    assert sum(row.base_score for row in held) / sum(row.n_tokens for row in held) < -1.5


def test_scores_where_context_tells_nothing(spark):
    # A made-up language of independent words, a few of them frequent. The best score is that of
    # the words alone, which needs tables drawn under the strength that the scores use.
    pick, chance = np.random.default_rng(3), 1 / np.arange(1, 31) ** 1.5
    chance /= chance.sum()
    drawn = pick.choice(30, (600, 40), p=chance)
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in text)) for i, text in enumerate(drawn.tolist())], "doc_id long, text string")
    got = [row for row in score_texts(docs, "doc_id % 4 <> 0").collect() if row.held_out]
    # The end of a text follows each word with a chance of 1 in 41.
    best = sum(np.log10(chance[drawn[row.doc_id]] * 40 / 41).sum() + np.log10(1 / 41) for row in got)
    assert sum(row.score for row in got) / 41 / len(got) > best / 41 / len(got) - 0.005


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    # One-word texts: the score is the chance of the word at the start times that of the end.
    rows = [(i, word) for i, word in enumerate(["a"] * 5 + ["b"] * 3 + ["c"])]
    asked = [(100 + i, word) for i, word in enumerate(["a", "b", "c", "", "new"])]
    docs = spark.createDataFrame(rows + asked, "doc_id long, text string")
    scores = {row.doc_id: row.score for row in score_texts(docs, "doc_id < 100").collect()}
    assert all(math.isfinite(score) and score < 0 for score in scores.values())
    assert sum(10 ** scores[i] for i in range(100, 105)) <= 1 + 1e-9
    assert scores[100] > scores[101] > scores[102] > scores[104]


def test_score_odd_rows(odd_docs, no_docs):
    assert all(math.isfinite(row.score) for row in score_texts(odd_docs, "doc_id > 3").collect())
    assert {row.n_known for row in score_texts(odd_docs, "false").collect()} == {0}
    assert score_texts(no_docs, "true").count() == 0


def test_totals_beyond_32_bits():
    rows = [row for block in (1, 2) for row in _asked("word", block, np.array([7], np.uint64), [np.array([3_000_000_000])], 0)]
    got = _add_up(pa.Table.from_pylist(rows, _ASKED)).to_pylist()
    assert [unpacked(row["data"][0], "<u8").tolist() for row in got] == [[6_000_000_000]] * 2


def test_table_draws_follow_the_exact_law_and_its_limit():
    keys = np.arange(1, 20001, dtype=np.uint64) << np.uint64(8)
    for customers in (5, 64, 70):
        drawn = draw_tables(np.full(20000, customers), np.full(20000, 3.0), 0.6, keys, 0).mean()
        weights = _partitions(0.6)[min(customers, 64), 1 : min(customers, 64) + 1] + np.log(3.0) * np.arange(1, min(customers, 64) + 1)
        chance = np.exp(weights - weights.max())
        assert abs(drawn - (chance * np.arange(1, len(chance) + 1)).sum() / chance.sum()) < (0.1 if customers <= 64 else 0.3)


def test_quality_on_held_out_texts(spark):
    pick = np.random.default_rng(4)
    words = np.array([a + b for a in "bcdfgklmnprst" for b in ("an", "el", "or", "ist")])
    good = [" ".join(pick.choice(words, 60)) + "." for _ in range(300)]
    poor = [" ".join(f"{w}###" if i % 2 else "buy" for w in pick.choice(words, 60)) for i in range(100)]  # made-up junk
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(good + poor)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(None, 1), (3, None), (9999, 0)], "doc_id long, quality int")
    model = fit_quality(docs, labels.where("doc_id % 3 <> 0 or doc_id is null"))
    scores = {row.doc_id: row.score for row in score_quality(docs, model).where("doc_id % 3 = 0").collect()}
    assert np.mean([(score >= 0.5) == (i < 300) for i, score in scores.items()]) > 0.95


def test_quality_of_odd_rows(odd_docs, no_docs):
    model = fit_trees(np.zeros((0, 26)), np.zeros(0))
    scored = score_quality(odd_docs, model)
    assert sorted(scored.columns) == sorted(odd_docs.columns)
    assert {row.score for row in scored.collect()} == {0.5}
    assert score_quality(no_docs, model).count() == 0
    assert fit_quality(no_docs, odd_docs.selectExpr("doc_id", "1 as quality")).predict(np.zeros((1, 26)))[0] == 0.5


def test_neighbours_against_brute_force(spark):
    pick = np.random.default_rng(6)
    vectors = pick.normal(size=(1500, 16))
    vectors[200:260] = vectors[200]  # ties
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15), (5004, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0"), part_rows=400, least_compared=100).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 1500, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(1500), -cosine))[:5].tolist()
        found = sorted((row["rank"], row.vec_id, row.score) for row in got if row.query_id == query)
        assert [rank for rank, _, _ in found] == [1, 2, 3, 4, 5]
        assert all(math.isclose(score, cosine[i], abs_tol=1e-9) for _, i, score in found)
        hits += len(set(best) & {i for _, i, _ in found})
    assert hits / 150 >= 0.9
    assert nearest_vectors(table.where("false"), table.where("false")).count() == 0


def test_query_blocks_are_not_gathered_in_the_driver(spark):
    blocks = spark.createDataFrame([(0, b"i", b"v")], "block int, ids binary, vectors binary")
    index = spark.createDataFrame([(part, b"i", b"v") for part in range(4)], "part int, ids binary, vectors binary")
    met = visits(blocks, index, 4)
    assert sorted(row.part for row in met.collect()) == [0, 1, 2, 3]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken

from quarry.llm.byte_codec import SPLIT_PATTERN, ByteEncoder, encode_and_decode_bytes, letters_too_new, read_ranks
from quarry.llm.target_resampling import draw_for_target, rank_for_target
from quarry.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("spread", [[5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 1], [2, 2 - 1e-9, 1, 0, 0, 0], [1] * 6])
def test_components_of_close_and_equal_eigenvalues(spread):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(spread) @ turn.T
    values, vectors = leading_components(matrix, 4)
    assert np.allclose(values, spread[:4], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-8)


def test_whitening_equals_numpy(spark):
    """Vectors invented for the test, with copies and unusable rows."""
    x = np.random.default_rng(5).standard_normal((300, 8)) * np.arange(1, 9)
    good = [(i, row.tolist(), "n") for i, row in enumerate([*x, x[0], x[1]])]
    bad = [(900, None, None), (901, [1.0, None] * 4, None), (902, [float("nan")] * 8, None), (903, [float("inf")] * 8, None), (904, [1.0, 2.0], None), (905, [], None)]
    out = whiten(spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, n string")).toPandas()
    assert len(out) == 4 * 302 and set(out.n) == {300} and out.vec_id.max() == 301
    steps = np.floor(256 * x)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    for component in range(1, 5):
        own = out[out.component == component].sort_values("vec_id")
        want = (steps - steps.mean(0)) @ vectors[:, -component] / math.sqrt(values[-component])
        got = own.whitened.to_numpy()[:300]
        assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-9)
        assert np.allclose(own.explained, values[-component] / values.sum())
    exact = ((300 * steps - steps.sum(0)) ** 2).sum(1).astype(int)
    assert out[out.component == 1].sort_values("vec_id").deviation.tolist()[:300] == exact.tolist()
    assert out.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, None)], "vec_id long, embedding array<double>")
    assert whiten(table).count() == 0
    assert whiten(table.where("false")).count() == 0


def drawn_by_hand(docs, target, percent):
    """The definition of the draw, text by text."""
    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return words + [a + b" " + b for a, b in zip(words, words[1:])], len(words)

    own, wanted = (Counter(crc32(f) % 10000 for text in texts for f in features(text)[0]) for texts in ([text for _, text in docs], target))
    total, wanted_total = sum(own.values()) + 10000, sum(wanted.values()) + 10000
    rows = []
    for doc_id, text in docs:
        found, n_words = features(text)
        gains = [math.floor(1000 * math.log((wanted[crc32(f) % 10000] + 1) * total / ((own[crc32(f) % 10000] + 1) * wanted_total))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: i + 1 for i, row in enumerate(able[: len(able) * percent // 100])}
    return {row[:4] + (ranks.get(row[0]),) for row in rows}


def test_draw_equals_its_definition(spark):
    """Texts invented for the test."""
    pick = np.random.default_rng(2)
    words = ["Alpha", "beta", "gamma-ray", "é", "梦", "x" * 80, "42", "don't", "\x01", "\n"]
    docs = [(i, " ".join(pick.choice(words, pick.integers(1, 60)))) for i in range(200)] + [(500, None), (501, ""), (502, "?!"), (503, "alpha")]
    target = ["alpha beta alpha beta 42", None, "", "é 梦 é"]
    table = spark.createDataFrame([(*row, "rank") for row in docs], "doc_id long, text string, rank string").repartition(3)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = rank_for_target(table, wanted)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = drawn_by_hand(docs, target, 25)
    assert {tuple(row) for row in got.collect()} == want
    drawn = draw_for_target(table, wanted)
    assert drawn.columns == table.columns
    assert {row.doc_id for row in drawn.collect()} == {row[0] for row in want if row[4]}


def test_draw_with_odd_rows(spark, odd_docs, no_docs):
    assert rank_for_target(odd_docs, no_docs).count() == odd_docs.count()
    assert rank_for_target(no_docs, odd_docs).count() == 0


@pytest.fixture(scope="module")
def rank_file(piece_model):
    return piece_model.replace("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def test_byte_ids_equal_the_library(spark, sf001, odd_docs, no_docs, rank_file):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    coded = encode_and_decode_bytes(docs, rank_file).collect()
    got = sorted((row.doc_id or -1, bytes(row.decoded), bytes(row.ids)) for row in coded)
    texts = [(row.doc_id or -1, row.text or "") for row in docs.collect()]
    assert got == sorted((i, text.encode(), np.array(library.encode_ordinary(text), "<u4").tobytes()) for i, text in texts)
    assert encode_and_decode_bytes(no_docs, rank_file).count() == 0


def test_byte_ids_of_new_letters(rank_file):
    """Letters newer than the library's tables, between signs and old letters."""
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    signs = letters_too_new()
    encoder = ByteEncoder(read_ranks(rank_file), signs=signs)
    texts = [f"a{letter}! {letter}b 1{letter}" for letter in [*signs[:50], "é", "梦"]] + ["", "plain"]
    assert encoder.encode(texts) == [np.array(library.encode_ordinary(text), "<u4").tobytes() for text in texts]

import time

from quarry.llm.decontamination import drop_leaks
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.piece_codec import _encoder

NAMES = "doc_id long, text string, _text string, _copy int, doc_key string, row int, kept_id int, every boolean, `a.b` int"


def test_filters_keep_columns_of_any_name(spark):
    """Rows invented for the test; the extra columns are named like the filters' own."""
    text = "one two three four five six seven eight nine ten"
    rows = [(i, own, f"t{i}", i, f"k{i}", i, i, None, i) for i, own in enumerate([text, text, "something else entirely in this row", text + " eleven"])]
    docs = spark.createDataFrame(rows, NAMES)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
    clean = drop_leaks(docs, spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert clean.columns == docs.columns
    assert [tuple(row) for row in clean.collect()] == [rows[2]]


def test_letters_outside_the_vocabulary_take_linear_time(piece_model):
    encoder = _encoder(piece_model)
    text = "\U00010450" * 100_000  # a rare alphabet
    start = time.monotonic()
    encoder.last_pieces(text)
    assert time.monotonic() - start < 5
    assert encoder.encode(text[:50] + "a" + text[:3])[:4] == encoder.encode(text[:1])[:4]

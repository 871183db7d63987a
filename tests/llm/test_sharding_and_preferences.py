import zlib
from collections import defaultdict

from quarry.llm.preferences import format_preferences
from quarry.llm.sharding import difference, shard_documents


def test_differencing_beats_dealing_in_order():
    sizes = [8, 7, 6, 5, 4]
    totals, bins = difference([[size, 0] for size in sizes])
    assert sorted(totals) == [14, 16]  # the known result of differencing for these numbers
    assert sorted(sum(size for size, own in zip(sizes, bins, strict=True) if own[0] == b) for b in (0, 1)) == [14, 16]


def test_shards_balance_bytes_and_keep_copies_together(spark):
    rows = [(i, "x" * (i * 37 % 900) + str(i // 2)) for i in range(2000)] + [(5000 + i, "same text") for i in range(300)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8, rows_per_task=70).collect()
    texts, sizes, slots, shards = dict(rows), defaultdict(int), defaultdict(list), defaultdict(set)
    for row in got:
        text = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        shards[text].add(row.shard)
    assert len(got) == len(rows) and len(sizes) == 8
    assert max(sizes.values()) - min(sizes.values()) <= 0.001 * sum(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in shards.values())


def test_shards_of_odd_rows(odd_docs, no_docs):
    got = shard_documents(odd_docs, 3).collect()
    assert len(got) == odd_docs.count()
    assert {row["size"] for row in got if row.doc_id in (0, 1)} == {1}
    assert shard_documents(no_docs, 3).count() == 0


def test_preferences_share_the_longest_prefix(spark):
    schema = "conv_id long, turn int, role string, text string"
    # Made-up conversations.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", None), (1, 3, "assistant", "bye"), (2, 0, "user", "a"),
              (3, 0, None, None), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (4, 0, "assistant", "z")]
    got = {row.conv_id: row for row in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].prompt_turns, got[1].prompt) == (1, "<|user|>\nhi<|end|>\n")
    assert [got[1].chosen[s.start : s.end] for s in got[1].chosen_mask] == ["yes<|end|>\n", "bye<|end|>\n"]
    assert [got[1].rejected[s.start : s.end] for s in got[1].rejected_mask] == ["no<|end|>\n"]
    assert (got[2].chosen, got[2].rejected, got[2].chosen_mask) == ("", "<|assistant|>\nb<|end|>\n", [])
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "<||>\n<|end|>\n", "")
    none = spark.createDataFrame([], schema)
    assert format_preferences(none, none).count() == 0

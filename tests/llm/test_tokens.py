import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.packed_ids import WordTokenizer, bits_for, pack, read_token_files, unpack, write_token_files
from quarry.llm.piece_codec import _encoder, encode_and_decode
from quarry.llm.token_counts import _transducer, count_tokens


def made_up_texts(n: int = 3000) -> list[str]:
    pick = random.Random(7)
    parts = ["the", "ing", "tion", " ", " ", "\n", "er", "▁", "é", "梦", "<", "0x0A>", "_", "²", ".", "12", "A"]
    return ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(n)]


def test_counts_and_ids_equal_the_library(piece_model):
    texts = made_up_texts()
    expected = SentencePieceProcessor(model_file=piece_model).encode(texts)
    encoder = _encoder(piece_model)
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == expected
    assert _transducer(piece_model).count(texts).tolist() == [len(ids) for ids in expected]


def test_ids_by_word_equal_the_library(word_tokenizer):
    texts = [text.replace("▁", "'s.").replace("²", "<|endoftext|>").replace("_", "<|ENDOFTEXT|>") for text in made_up_texts()]
    expected = [found.ids for found in Tokenizer.from_file(word_tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(word_tokenizer).encode(texts)] == expected


def test_every_letter_before_a_mark_equals_the_library(word_tokenizer):
    words = [word for letter in map(chr, range(0x3000)) if letter.isalpha() for word in (f"a{letter}b", f"a{letter}.")]
    expected = [found.ids for found in Tokenizer.from_file(word_tokenizer).encode_batch(words, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(word_tokenizer).encode(words)] == expected


def test_token_counts_of_odd_rows(odd_docs, no_docs, piece_model):
    sp = SentencePieceProcessor(model_file=piece_model)
    got = sorted(map(tuple, count_tokens(odd_docs, piece_model).collect()), key=str)
    rows = odd_docs.select("doc_id", "text").collect()
    assert got == sorted([(i, len((text or "").encode()), len(sp.encode(text or ""))) for i, text in rows], key=str)
    assert count_tokens(no_docs, piece_model).count() == 0


def test_round_trip_of_odd_rows(odd_docs, no_docs, piece_model):
    sp = SentencePieceProcessor(model_file=piece_model)
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    got = encode_and_decode(odd_docs, piece_model).collect()
    assert len(got) == odd_docs.count()
    for row in got:
        ids = [sp.bos_id(), *sp.encode(texts[row.doc_id]), sp.eos_id()]
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert row.decoded == sp.decode(ids)
    assert encode_and_decode(no_docs, piece_model).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32).flatmap(lambda bits: st.tuples(st.just(bits), st.lists(st.integers(0, 2**bits - 1), max_size=300))), st.data())
def test_any_range_unpacks(packed, data):
    bits, ids = packed
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert unpack(pack(np.array(ids, "<u4"), bits), bits, start, end).tolist() == ids[start:end]
    assert bits_for(2**bits) == bits


def test_token_files_follow_document_order(spark, odd_docs, no_docs, word_tokenizer, tmp_path):
    write_token_files(odd_docs, word_tokenizer, str(tmp_path / "some"), end_id=2, partitions=3)
    got = read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(word_tokenizer), 0
    rows = odd_docs.select("doc_id", "text").collect()
    rows.sort(key=lambda row: (row.doc_id is not None, row.doc_id or 0))
    assert len(got) == len(rows)
    for row, found in zip(rows, got, strict=True):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert tuple(found) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_token_files(no_docs, word_tokenizer, str(tmp_path / "none"), end_id=2, partitions=3)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0

"""Jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns its result.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``embeddings`` (vec_id, embedding). Tokenizer files are looked for in the folder that
the environment variable ``TOKENIZER_DIR`` names, unless a job is given another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_codec import encode_and_decode_bytes
from quarry.llm.decontamination import find_leaks
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packed_ids import read_token_files, write_token_files
from quarry.llm.permutation_index import nearest_vectors
from quarry.llm.piece_codec import encode_and_decode
from quarry.llm.pitman_yor import score_texts
from quarry.llm.quality import fit_quality, score_quality
from quarry.llm.sharding import shard_documents
from quarry.llm.target_resampling import rank_for_target
from quarry.llm.token_counts import count_tokens
from quarry.llm.whitening import whiten
from quarry.session import scratch_path

TOKEN_LIMIT = 4096
GOOD_SCORE = 0.3


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def id_hash(column: str, groups: int) -> F.Column:
    """A fixed pseudo-random group of an id, to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % groups


def token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    counts = count_tokens(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, in whatever order of its parts."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by the pairs of neighbouring words they share."""
    return near_duplicates(read(spark, base_dir, "documents"), shingle_words=2)


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of the corpus."""
    docs = read(spark, base_dir, "documents").withColumn("fold", id_hash("doc_id", 7))
    return score_texts(docs, "fold <> 2")


def piece_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    coded = encode_and_decode(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = id_hash("doc_id", 5) == 0
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, and read where each lies and what it holds."""
    folder = scratch_path(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), folder, end_id=2,
                      partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_token_files(spark, folder)


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of documents with nearly equal bytes, copies of a text together."""
    placed = shard_documents(read(spark, base_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(read(spark, base_dir, "embeddings"))


def target_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark in their words."""
    return rank_for_target(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def byte_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    coded = encode_and_decode_bytes(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

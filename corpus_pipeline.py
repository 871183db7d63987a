"""From raw documents to training tokens: drop poor texts, near-duplicates and benchmark
passages, then encode what is left."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import drop_leaks
from quarry.llm.jobs import GOOD_SCORE, read, tokenizer_file
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.piece_codec import encode_and_decode
from quarry.llm.quality import fit_quality, score_quality
from quarry.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` holds for poor."""
    model = fit_quality(docs, read(spark, base_dir, "labels"))
    score = next(name for name in map("score_{}".format, range(len(docs.columns) + 1)) if name not in docs.columns)
    return score_quality(docs, model, score_column=score).where(F.col(score) >= GOOD_SCORE).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return drop_leaks(docs, read(spark, base_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers) and the text they
    decode to."""
    return encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model", None))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next one to read."""
    docs, folder = read(spark, base_dir, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

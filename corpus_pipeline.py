"""A training corpus made from raw documents, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the columns of the input; the last returns token ids.  `run` writes every
stage's result as Parquet before the next one reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs import shared_folder
from touchline.llm import bpe, contamination, lines, simhash, toxicity
from touchline.llm.jobs import table, word_tokenizer


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected; those without an id stay."""
    return docs.join(rejected.select(F.col("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, judged by labelled ones."""
    return toxicity.rows_below(docs, toxicity.fit(docs, table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines that occur in an earlier document."""
    kept = lines.dedup_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicates(docs, shingle=4, radius=4).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    return _without(docs, contamination.find_passages(docs, table(spark, sf_dir, "benchmark")).where("size(exact) > 0"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    encoded = bpe.encode(docs, word_tokenizer())
    return bpe.decode(encoded.withColumn("tokens", F.col("ids")), word_tokenizer(), ids_col="ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, kept in a new folder of the shared
    checkpoint storage."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The corpus jobs over a folder of tables: each applies one operator to a whole
table and returns its full result in a compact form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, contamination, lines, packing, pages, passages, periodic, repetition, simhash, substrings, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out():
    """One document in five, by a checksum of its id, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    index = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score(docs, index)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = bpe.encode(table(spark, folder, "documents"), word_tokenizer())
    counted = encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(counted, word_tokenizer())
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repetition_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures of every document and whether the quality rules keep it."""
    return repetition.repetition_quality(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed from every document as parts of repeated passages."""
    kept = lines.dedup_lines(table(spark, folder, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and its items."""
    found = contamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.flatten(F.transform("exact", lambda m: F.sequence(m["start"], m["start"] + m["size"] - 1)))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("exact", lambda m: m["items"]))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(hit)).cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("exact") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as parts of passages that occur earlier."""
    kept = passages.dedup_passages(table(spark, folder, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document as parts of strings that occur again anywhere."""
    kept = substrings.dedup_substrings(table(spark, folder, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the longest one, and digests of all runs
    and of the text in which each is cut to its first period."""
    found = periodic.find_periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    found = found.withColumn("top", F.array_min(order))
    length, period = -F.col("top.less"), F.col("top.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("top.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or of its pieces, in training sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), word_tokenizer()))

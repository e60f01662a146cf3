"""Questions that blocks of texts put to the whole corpus.

Texts are dealt into blocks by a hash of their id.  A block lists entries (hashes)
once each, dealt into shards by value; a shard sees the entries of all blocks,
answers each with one bit, and the bits return to the blocks.  However often an
entry occurs, a block sends it once, so no shard grows with a hot passage, and no
list of all entries ever exists in one place."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text

BLOCK_BYTES = 8 << 20
#: Bytes of text whose entries one shard answers.
SHARD_BYTES = 32 << 20
ENTRIES = "block int, shard int, entries binary"
ANSWERS = "block int, shard int, question int, bits binary"
NO_ID = np.iinfo(np.int64).min


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of a finished job are deleted at once, so that
    passes over a corpus do not pile them up."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def deal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """(block, doc_id, text) and the number of shards, both sized by the texts."""
    docs = id_and_text(docs, id_col, text_col)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")), max(1, math.ceil(size / SHARD_BYTES))


def listed(block: int, shard_of: np.ndarray, entries: np.ndarray) -> pa.Table:
    """The rows in which a block sends its entries."""
    order = np.argsort(shard_of, kind="stable")
    shards, starts = np.unique(shard_of[order], return_index=True)
    parts = np.split(entries[order], starts[1:]) if len(shards) else []
    return pa.table({
        "block": pa.array([block] * len(shards), pa.int32()),
        "shard": pa.array(shards, pa.int32()),
        "entries": pa.array([p.tobytes() for p in parts], pa.binary()),
    })


def answers(lists: DataFrame, kind: np.dtype, judge: Callable[[np.ndarray], np.ndarray], question: int) -> DataFrame:
    """Judge all entries of a shard together; one bit for each, by block."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, kind) for x in table.column("entries").to_pylist()]
        bits = np.split(judge(np.concatenate(parts)), np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({
            "block": table.column("block"),
            "shard": table.column("shard"),
            "question": pa.array([question] * len(parts), pa.int32()),
            "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()),
        })

    return lists.groupBy("shard").applyInArrow(run, ANSWERS)


def answered(table: pa.Table, question: int, shard_of: np.ndarray) -> np.ndarray:
    """The answers to a block's entries, in the block's own order."""
    result = np.zeros(len(shard_of), bool)
    order = np.argsort(shard_of, kind="stable")
    bounds = np.searchsorted(shard_of[order], np.arange(int(shard_of.max(initial=0)) + 2))
    for shard, asked, bits in zip(*(table.column(c).to_pylist() for c in ("shard", "question", "bits"))):
        if asked == question:
            at = order[bounds[shard] : bounds[shard + 1]]
            result[at] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(bool)
    return result

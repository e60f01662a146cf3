"""Removal of word passages that occur earlier in the corpus.

A first pass counts hashed word windows in sketches that are merged by shard and
can only overestimate.  A second pass compares exactly the windows that may be
repeated, and none that is can be missed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from touchline.llm.blocks import ENTRIES, NO_ID, answered, answers, deal, listed, shuffles_removed
from touchline.llm.texts import WordHashes, as_bytes, covered, rolling

COUNTS, FIRSTS = 0, 1
CELL = np.dtype("<u4")
HOLDER = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc", "<i8")])


class BlockWindows:
    """Word windows of one block of documents, in order of id and position."""

    def __init__(self, table: pa.Table, length: int, shards: int):
        table = table.combine_chunks()
        ids = pc.fill_null(table.column("doc_id"), int(NO_ID)).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.length, self.shards, self.table = length, shards, table.take(pa.array(order))
        self.texts = [text.split() for text in as_bytes(self.table.column("text").combine_chunks())]
        self.sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.ends = np.cumsum(self.sizes)
        self.words = [w for text in self.texts for w in text]
        hashes = rolling(WordHashes().of(self.words), length)
        inside = np.arange(len(hashes)) + length <= np.repeat(self.ends, self.sizes)[: len(hashes)]
        self.starts = np.flatnonzero(inside)
        self.doc = np.repeat(ids[order], self.sizes)[self.starts]
        self.place = self.starts - np.repeat(self.ends - self.sizes, self.sizes)[self.starts]
        self.distinct, self.which, self.counts = np.unique(hashes[self.starts], return_inverse=True, return_counts=True)

    def sketch(self) -> tuple[np.ndarray, np.ndarray]:
        """Shard and counter cell of each distinct window hash."""
        return (self.distinct >> np.uint64(32)) % np.uint64(self.shards), (self.distinct & np.uint64(0xFFFFFFFF)).astype(CELL)

    def holders(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For the windows that may be repeated: their index, the group of equal
        windows each is in, the first window of each group, and the groups' entries."""
        maybe = answered(replies, COUNTS, self.sketch()[0].astype(np.int64)) | (self.counts > 1)
        at = np.flatnonzero(maybe[self.which])
        digests = b"".join(xxhash.xxh3_128_digest(b" ".join(self.words[s : s + self.length])) for s in self.starts[at].tolist())
        high, low = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        order = np.lexsort((low, high))
        new = np.ones(len(at), bool)
        new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
        group = np.empty(len(at), np.int64)
        group[order] = np.cumsum(new) - 1
        first = order[new]
        entries = np.empty(len(first), HOLDER)
        entries["high"], entries["low"], entries["doc"] = high[first], low[first], self.doc[at[first]]
        return at, group, at[first], entries

    def shard_of(self, entries: np.ndarray) -> np.ndarray:
        return (entries["high"] % np.uint64(self.shards)).astype(np.int64)


def _counted_twice(cells: np.ndarray) -> np.ndarray:
    """Entries whose cell of the merged sketch counts two or more."""
    _, which, counts = np.unique(cells, return_inverse=True, return_counts=True)
    return counts[which] > 1


def _held_earlier(entries: np.ndarray) -> np.ndarray:
    """Entries whose window also occurs in a document with a smaller id."""
    order = np.lexsort((entries["doc"], entries["low"], entries["high"]))
    ranked = entries[order]
    new = np.ones(len(order), bool)
    new[1:] = (ranked["high"][1:] != ranked["high"][:-1]) | (ranked["low"][1:] != ranked["low"][:-1])
    first = ranked["doc"][new][np.cumsum(new) - 1]
    result = np.empty(len(order), bool)
    result[order] = ranked["doc"] > first
    return result


def dedup_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row: the words left, joined by
    one space, after removing every word under a window of `length` words that also
    starts earlier, in a document with a smaller id or further up in the same one.

    Windows are judged on the input.  Words are runs without ASCII white space.
    NULL and empty texts have no words; texts shorter than a window lose nothing.
    A NULL id is the smallest.  Rows that share id and text are one document:
    none of them is earlier than the other.
    """
    dealt, shards = deal(docs, id_col, text_col)

    def sketch(key: tuple, table: pa.Table) -> pa.Table:
        shard_of, cells = BlockWindows(table, length, shards).sketch()
        return listed(key[0].as_py(), shard_of, cells)

    def hold(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = BlockWindows(table, length, shards)
        entries = block.holders(replies)[3]
        return listed(key[0].as_py(), block.shard_of(entries), entries)

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = BlockWindows(table, length, shards)
        at, group, first, entries = block.holders(replies)
        earlier = answered(replies, FIRSTS, block.shard_of(entries))[group]
        earlier |= (block.doc[at] != block.doc[first[group]]) | (block.place[at] != block.place[first[group]])
        starts = np.zeros(len(block.words), bool)
        starts[block.starts[at[earlier]]] = True
        gone = np.split(covered(starts, length, len(block.words)), block.ends[:-1])
        kept = [b" ".join(w for w, out in zip(text, lost.tolist()) if not out) if lost.any() else b" ".join(text) for text, lost in zip(block.texts, gone)]
        return pa.table({
            "doc_id": block.table.column("doc_id"),
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(block.sizes, pa.int64()),
            "n_removed": pa.array([int(lost.sum()) for lost in gone], pa.int64()),
        })

    with shuffles_removed(docs.sparkSession):
        lists = dealt.groupBy("block").applyInArrow(sketch, ENTRIES)
        counted = answers(lists, CELL, _counted_twice, COUNTS).checkpoint()
        lists = dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(hold, ENTRIES)
        firsts = answers(lists, HOLDER, _held_earlier, FIRSTS).checkpoint()
    replies = counted.union(firsts)
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")

"""Removal of long byte strings that occur more than once in the corpus, found with
suffix arrays.

Every string of the wanted length holds an anchor: the position in it whose short
gram has the smallest hash.  Equal strings have equal anchors, so only texts around
anchors with equal grams need comparing.  For each gram those texts are sorted by
what follows the anchor into a suffix array; a stack scan over its common prefixes
visits the interval tree, and in each interval the texts' common left extensions
tell which of them continue into a repeat that is long enough."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.blocks import ENTRIES, answered, answers, deal, listed, shuffles_removed
from touchline.llm.texts import as_bytes, covered

GRAM = 32
#: Bytes whose grams are hashed at a time.
PART_BYTES = 2 << 20
#: Texts around one gram that are sorted together.  The texts of a more frequent
#: gram are compared by the hashes of all their strings instead, spread over tasks.
MOST_SORTED = 20_000
BYTE_HASHES = np.array([xxhash.xxh3_64_intdigest(bytes([i])) for i in range(256)], np.uint64)
KEY = np.dtype("<u8")
LOW = np.uint64(32)
PLACES = "block int, name binary, spans array<int>"


def anchors(data: np.ndarray, ends: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Rows (first start, last start, anchor, gram hash): the strings of `length` bytes
    that begin from the first to the last start share the anchor.  No string
    crosses the end of a text."""
    if len(data) < length:
        return np.zeros((0, 4), np.uint64)
    grams, factor, step = BYTE_HASHES[data], 0x9E3779B97F4A7C15, 1
    while step < GRAM:
        grams = grams[:-step] * np.uint64(factor) + grams[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    grams ^= grams >> LOW
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    best = (grams >> LOW << LOW) | np.arange(len(grams), dtype=np.uint64)
    spread, step = length - GRAM + 1, 1
    while 2 * step <= spread:
        best, step = np.minimum(best[:-step], best[step:]), 2 * step
    best = np.minimum(best[: len(best) - (spread - step)], best[spread - step :])
    starts = np.flatnonzero(np.arange(len(best)) + length <= np.repeat(ends, sizes)[: len(best)])
    if not len(starts):
        return np.zeros((0, 4), np.uint64)
    at = best[starts] & np.uint64(0xFFFFFFFF)
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([new[1:], [len(starts)]]) - 1
    return np.stack([starts[new].astype(np.uint64), starts[last].astype(np.uint64), at[new], grams[at[new].astype(np.int64)]], 1)


class BlockAnchors:
    """Anchors of one block of documents, and the texts around them."""

    def __init__(self, table: pa.Table, length: int, shards: int):
        self.length, self.shards, self.ids = length, shards, table.column("doc_id")
        texts = as_bytes(table.column("text").combine_chunks())
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.sizes)
        self.data = b"".join(texts)
        whole, found = np.frombuffer(self.data, np.uint8), []
        part = self.ends // PART_BYTES
        for docs in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
            if len(docs):
                base = self.ends[docs[0]] - self.sizes[docs[0]]
                rows = anchors(whole[base : self.ends[docs[-1]]], self.ends[docs] - base, self.sizes[docs], length)
                rows[:, :3] += np.uint64(base)
                found.append(rows)
        rows = np.concatenate(found) if found else np.zeros((0, 4), np.uint64)
        self.first, self.last, self.anchor = rows[:, :3].astype(np.int64).T
        self.keys, self.which, self.counts = np.unique(rows[:, 3], return_inverse=True, return_counts=True)

    def shard_of(self) -> np.ndarray:
        return (self.keys % np.uint64(self.shards)).astype(np.int64)

    def around(self, i: int) -> bytes:
        return self.data[self.first[i] : self.last[i] + self.length]

    def surroundings(self, replies: pa.Table) -> dict[bytes, list[int]]:
        """Anchors whose gram occurs again, by a name made of the anchor's place and the
        text around it.  A block arrives anew for each pass, with its documents in any
        order, so what one pass finds can only return to the same texts by content."""
        again = answered(replies.filter(pc.equal(replies.column("question"), 0)), 0, self.shard_of()) | (self.counts > 1)
        groups: dict[bytes, list[int]] = {}
        for i in np.flatnonzero(again[self.which]).tolist():
            place = int(self.anchor[i] - self.first[i]).to_bytes(8, "little")
            groups.setdefault(xxhash.xxh3_128_digest(place + self.around(i)), []).append(i)
        return groups


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) + 1
    while high - low > 1:
        middle = (low + high) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle
    return low


def prefix_intervals(ordered: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The interval tree of sorted strings: (common prefix, start, end) for each
    maximal range of two or more that share a prefix."""
    stack: list[tuple[int, int]] = []
    for at in range(1, len(ordered) + 1):
        shared = common_prefix(ordered[at - 1], ordered[at]) if at < len(ordered) else 0
        start = at - 1
        while stack and stack[-1][0] > shared:
            depth, start = stack.pop()
            yield depth, start, at
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, start))


def repeats_around(texts: list[tuple[int, bytes, int]], length: int) -> list[list[int]]:
    """For each text (anchor place, bytes, copies), the strings of `length` bytes that
    also occur in another text or copy, as flat pairs of least and greatest
    distance from their start to the anchor."""
    spans: list[list[int]] = [[0, left] if copies > 1 else [] for left, _, copies in texts]
    before = [text[:left][::-1] for left, text, _ in texts]
    after = [text[left:] for left, text, _ in texts]
    order = sorted(range(len(texts)), key=after.__getitem__)
    for depth, start, end in prefix_intervals([after[i] for i in order]):
        least = max(0, length - depth)
        members = sorted((i for i in order[start:end] if len(before[i]) >= least), key=before.__getitem__)
        shared = [-1, *(common_prefix(before[a], before[b]) for a, b in zip(members, members[1:])), -1]
        for at, i in enumerate(members):
            if (most := max(shared[at], shared[at + 1])) >= least:
                spans[i] += [least, most]
    return spans


def _sorted_together(texts: DataFrame, length: int) -> DataFrame:
    """Repeats found with one suffix array for each gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(group: list[tuple]) -> pa.RecordBatch:
            spans = repeats_around([g[2:] for g in group], length)
            hits = [(g[0], g[1], s) for g, s in zip(group, spans) if s]
            return pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.list_(pa.int32())))], ["block", "name", "spans"])

        current, group, waiting = None, [], []
        for batch in batches:
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "block", "name", "place", "around", "copies"))):
                if key != current:
                    if group:
                        waiting.append(finish(group))
                    current, group = key, []
                group.append(tuple(row))
            if waiting:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting = []
        if group:
            yield finish(group)

    return texts.repartition("key").sortWithinPartitions("key").mapInArrow(run, PLACES)


def _hashed_apart(texts: DataFrame, length: int) -> DataFrame:
    """The same repeats from hashes of all strings, for grams too frequent to sort in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, name, place, text, copies in zip(*(batch.column(c).to_pylist() for c in ("block", "name", "place", "around", "copies"))):
                count = len(text) - length + 1
                hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(text[i : i + length]) for i in range(count)), "<i8").reshape(-1, 2)
                columns = [np.full(count, block, np.int32), [name] * count, place - np.arange(count, dtype=np.int32), np.full(count, copies, np.int32), hashes[:, 0].copy(), hashes[:, 1].copy()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "name", "distance", "copies", "h1", "h2"])

    strings = texts.mapInArrow(run, "block int, name binary, distance int, copies int, h1 bigint, h2 bigint")
    again = strings.groupBy("h1", "h2").agg(F.sum("copies").alias("n")).where("n > 1")
    hits = strings.join(again, ["h1", "h2"]).groupBy("block", "name")
    return hits.agg(F.flatten(F.collect_list(F.array("distance", "distance"))).alias("spans"))


def dedup_substrings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", most_sorted: int = MOST_SORTED) -> DataFrame:
    """(doc_id, kept, n_bytes, n_spans) for every row: the UTF-8 bytes left after
    removing every byte under a string of `length` bytes that also starts anywhere
    else, in any text or the same one, and the number of removed runs.

    Strings are judged on the input, may overlap and never cross texts.  All
    occurrences go, the first as well, so repeated rows of at least `length` bytes
    lose everything.  NULL and empty texts have no bytes; ids play no part.
    """
    dealt, shards = deal(docs, id_col, text_col)

    def keys(key: tuple, table: pa.Table) -> pa.Table:
        block = BlockAnchors(table, length, shards)
        return listed(key[0].as_py(), block.shard_of(), block.keys.astype(KEY))

    def repeated(found: np.ndarray) -> np.ndarray:
        _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
        return counts[which] > 1

    def around(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = BlockAnchors(table, length, shards)
        groups = block.surroundings(replies)
        one = np.array([at[0] for at in groups.values()], np.int64)
        return pa.table({
            "key": pa.array(block.keys[block.which[one]].view(np.int64)),
            "block": pa.array([key[0].as_py()] * len(groups), pa.int32()),
            "name": pa.array(list(groups), pa.binary()),
            "place": pa.array(block.anchor[one] - block.first[one], pa.int32()),
            "around": pa.array(map(block.around, one), pa.binary()),
            "copies": pa.array([len(at) for at in groups.values()], pa.int32()),
        })

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = BlockAnchors(table, length, shards)
        places = block.surroundings(replies)
        starts = np.zeros(len(block.data), bool)
        for name, spans in zip(replies.column("name").to_pylist(), replies.column("spans").to_pylist()):
            for i in places[name] if spans else ():
                for least, most in zip(spans[::2], spans[1::2]):
                    starts[max(block.anchor[i] - most, block.first[i]) : min(block.anchor[i] - least, block.last[i]) + 1] = True
        gone = covered(starts, length, len(block.data))
        data, kept, runs = np.frombuffer(block.data, np.uint8), [], []
        for start, end in zip(block.ends - block.sizes, block.ends):
            lost = gone[start:end]
            kept.append(data[start:end][~lost].tobytes())
            runs.append(int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum()))
        return pa.table({"doc_id": block.ids, "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(block.sizes), "n_spans": pa.array(runs, pa.int64())})

    with shuffles_removed(docs.sparkSession):
        again = answers(dealt.groupBy("block").applyInArrow(keys, ENTRIES), KEY, repeated, 0).checkpoint()
        texts = dealt.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(
            around, "key bigint, block int, name binary, place int, around binary, copies int"
        ).checkpoint()
        frequent = texts.groupBy("key").count().where(F.col("count") > most_sorted).checkpoint()
        found = _sorted_together(texts.join(frequent, "key", "left_anti"), length)
        if not frequent.isEmpty():
            found = found.union(_hashed_apart(texts.join(frequent, "key", "left_semi"), length))
        found = found.checkpoint()
    replies = again.withColumns({"name": F.lit(b""), "spans": F.array().cast("array<int>")}).unionByName(
        found.withColumns({"question": F.lit(1), "shard": F.lit(0), "bits": F.lit(b"")})
    )
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(remove, "doc_id bigint, kept binary, n_bytes bigint, n_spans bigint")

"""Best-fit packing of token sequences into training sequences of a fixed length.

Spark sorts the pieces by length and ranks them; all pieces of one length are alike to the
packing, and so are all sequences with equal gaps.  Each round takes one length, from the
longest down, and matches all its pieces at once: by rank they fill the smallest gaps that
hold them, and the gaps that remain are updated.  The rounds need only the number of pieces
of each length, so their work is bounded by the capacity, not by the corpus.  The pieces
then find their places by rank, each task along its own sorted range."""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.texts import as_bytes, id_and_text, map_texts

CAPACITY = 4096
END_ID = 1
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds(dict):
    """Token ids of each distinct word, as 32-bit numbers.  Forgets all when
    full.

    Words of Latin letters, digits and signs are put together from parts that are looked up
    as well, since most words differ only in case or in the signs around them; the
    tokenizer's own pattern tells the parts.  It encodes all other words itself."""

    LIMIT = 600_000

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        self.findall = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # No special token can hide in a word without the signs that they begin with.
        special = "".join(re.escape(t["content"][0]) for t in described["added_tokens"])
        self.plain = re.compile(f"(?:(?![{special}])[!-~¡-ÿ])+" if special else "[!-~¡-ÿ]+").fullmatch
        self.to_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
            self.parts.clear()
        text = word.decode()
        if self.plain(text):
            text = text.lower()
            parts = (text,) if text.isalpha() else (text[:-1], text[-1]) if text[-1] in ".," and text[:-1].isalpha() else self.findall(text)
            ids = b"".join([self.parts.get(p) or self.part(p) for p in parts])
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def part(self, part: str) -> bytes:
        letters = part if part.isascii() else self.to_letters(part)[0][0]
        ids = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return ids


@lru_cache(1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The table of a Python worker, kept from task to task."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of every row and `end_id`
    after them, cut into pieces of `capacity` ids where there are more.

    ids are those that the tokenizer gives for the whole text without added special tokens;
    ids_crc32 is the checksum of a piece's ids as little-endian 32-bit numbers.  A NULL or
    empty text gives one piece with `end_id` alone, and repeated rows give pieces each.
    """
    end = array("I", [end_id]).tobytes()

    def start():
        ids_of = word_ids(tokenizer_file).__getitem__

        def compute(part: pa.RecordBatch) -> list:
            pieces = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), as_bytes(part.column("text"))):
                ids = b"".join(map(ids_of, text.split())) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    pieces.append((doc_id, n, at // 4, len(piece) // 4, crc32(piece)))
            return [pa.array(c, k) for c, k in zip(zip(*pieces), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]

        return compute

    return map_texts(id_and_text(docs, id_col, text_col), start, PIECES)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are: rows (length, rank,
    per, sequence, offset), by length and rank.  From this rank on, `per` pieces each go
    next to one another into this sequence, the next one and so on, beginning at `offset`.

    There are a few rows per length, as sequences with equal gaps are kept as ranges."""
    rows, sequences = [], 0
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)
    gaps: list[int] = []  # those with sequences, sorted

    def leave(gap: int, first: int, n: int) -> None:
        if n and gap:
            if not ranges[gap]:
                insort(gaps, gap)
            ranges[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = ranges[gap].pop()
                if not ranges[gap]:
                    del gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-(total - rank) // (capacity // length))
                sequences += n
            per = min(gap // length, total - rank)
            filled = min(n, (total - rank) // per)
            rows.append((length, rank, per, first, capacity - gap))
            rank += filled * per
            leave(gap - per * length, first, filled)
            leave(gap, first + filled, n - filled)
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every piece: its training sequence and its place there.

    Of `pieces` the columns of `token_pieces` are read and returned; lengths are from 1 to
    `capacity`.  The pieces of a sequence follow one another without gaps.  Pieces with equal
    or missing ids are placed each; an empty table gives no rows.
    """
    kept = [column.split()[0] for column in PIECES.split(", ")]
    pieces = pieces.select(*kept).checkpoint()  # sorting by range reads its input twice

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            ranks = []
            for length in batch.column("length").to_pylist():
                ranks.append(seen[length])
                seen[length] += 1
            yield batch.append_column("rank", pa.array(ranks, pa.int64()))

    ordered = pieces.repartitionByRange("length", *(c for c in kept if c != "length")).sortWithinPartitions("length")
    ordered = ordered.withColumn("range", F.spark_partition_id())
    ordered = ordered.mapInArrow(ranked, f"{PIECES}, range int, rank bigint").checkpoint()

    # Ranges are disjoint but for their ends, so this has a row per length and per range.
    found = ordered.groupBy("length", "range").agg(F.count(F.lit(1)).alias("n")).orderBy("length", "range").collect()
    counts: Counter = Counter()
    before = {}
    for length, part, n in found:
        before[length, part] = counts[length]
        counts[length] += n
    places = plan(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast((before, places))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, places = shared.value
        keys = (places[:, 0] << 44) + places[:, 1]
        for batch in batches:
            lengths, parts, ranks = (batch.column(c).to_numpy() for c in ("length", "range", "rank"))
            ranks = ranks + np.fromiter(map(before.__getitem__, zip(lengths.tolist(), parts.tolist())), np.int64, len(ranks))
            _, rank, per, sequence, offset = places[np.searchsorted(keys, (lengths << 44) + ranks, "right") - 1].T
            ranks = ranks - rank
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence + ranks // per), pa.array(offset + ranks % per * lengths)], [*kept, "sequence_id", "offset"]
            )

    return ordered.mapInArrow(placed, f"{PIECES}, sequence_id bigint, offset bigint")


def sequence_ids(packed: DataFrame, encoded: DataFrame) -> DataFrame:
    """(sequence_id, ids): the training sequences themselves.  `encoded` holds the token
    ids of every document, under a doc_id that occurs once, with the closing id."""
    parts = packed.join(encoded.select("doc_id", "ids"), "doc_id").select(
        "sequence_id", F.struct("offset", F.slice("ids", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("ids")).alias("part")
    )
    return parts.groupBy("sequence_id").agg(F.flatten(F.array_sort(F.collect_list("part"))["ids"]).alias("ids"))

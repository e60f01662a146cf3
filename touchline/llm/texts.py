"""Shared helpers for operators that walk whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that are unpacked into Python objects at a time.  A single
#: longer text is still processed whole.
SLICE_BYTES = 1 << 20


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that text operators read, under fixed names, so that no
    other column of the table can clash with what an operator adds."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts add up to about `limit` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(groups)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        if end > start:
            yield batch.slice(start, end - start)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; NULL becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def map_texts(frame: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], list]], schema: str) -> DataFrame:
    """Apply a function to every slice of texts.  `start` runs once per task and
    returns the function, which gives the columns of `schema` in order."""
    names = [field.strip().split(" ")[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)], names)

    return frame.mapInArrow(run, schema)


class WordHashes(dict):
    """64-bit hash of each word, computed once per word; forgets all when full."""

    LIMIT = 150_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive values, by position of its start."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    count = len(values) - length + 1
    hashes = np.zeros(count, np.uint64)
    for k in range(length):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[k : k + count]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` positions lie in a run of `length` that begins at a True start."""
    edges = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(starts)
    edges[at] += 1
    edges[at + length] -= 1
    return np.cumsum(edges[:-1]) > 0

"""Spelling variants: rare words grouped with the common word one edit away.

Two words one edit apart share all but one part of a few equal ones, counted from both
ends.  So words are dealt into shards by what they share, once for each part that may
differ.  A shard is a sorted list of the differing parts, scanned with banded rows of the
edit matrix: a row is kept as long as neighbours in the list share the letters it stands
for, and all words that begin alike are passed over once more than one edit is certain."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import as_bytes, slices

#: Fewest letters and occurrences of a word that is compared with others.
LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: How many times as common a word's form must be.
TIMES_AS_COMMON = 10
#: Letters in the part of a word that may differ, as long as there are few parts.
PART_LETTERS = 3
MOST_PARTS = 16
#: Distinct words that a task counts before it passes the counts on.
COUNTED_TOGETHER = 200_000
SHARDED = "size int, part int, shared string, own string, n bigint"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, and their occurrences."""
    pattern = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in as_bytes(part.column("text")):
                    counts.update(pattern.findall(text.lower().decode()))
                if len(counts) >= COUNTED_TOGETHER:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def part_bounds(size: int) -> list[int]:
    """Where the parts of a word of this size begin and end."""
    parts = min(MOST_PARTS, -(-size // PART_LETTERS))
    return [size * k // parts for k in range(parts + 1)]


def shards_of(word: str) -> Iterator[tuple[int, int, str, str]]:
    """(size, part, shared, own) for each part of a word that may differ: as one of two
    words of its size, and as the longer of two."""
    for size in (len(word), len(word) - 1):
        if size >= LEAST_LETTERS:
            bounds = part_bounds(size)
            for part, (start, end) in enumerate(zip(bounds, bounds[1:])):
                rest = len(word) - (size - end)
                yield size, part, word[:start] + word[rest:], word[start:rest]


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of positions in a sorted list of distinct words, of sizes that differ by one
    at most, that one inserted, deleted or replaced letter turns into each other."""
    for i, word in enumerate(words):
        letters = word + "\0\0"
        # Row d holds the edits between the first d letters of a listed word and the
        # first d-1, d and d+1 letters of this one; it starts with the word itself.
        last, rows, j = word, [(1, 0, 1)] * (len(word) + 1), i + 1
        while j < len(words):
            other, depth = words[j], 0
            most = min(len(last), len(other), len(rows) - 1)
            while depth < most and last[depth] == other[depth]:
                depth += 1
            del rows[depth + 1 :]
            for at in range(depth, len(other)):
                letter, (less, same, more) = other[at], rows[at]
                less = min(less + (letters[at - 1] != letter), same + 1)
                same = min(same + (letters[at] != letter), more + 1, less + 1)
                more = min(more + (letters[at + 1] != letter), same + 1)
                if min(less, same, more) > 1:
                    j = bisect_left(words, other[: at + 1] + "\U0010ffff", j + 1)
                    break
                rows.append((less, same, more))
            else:
                if rows[-1][1 + len(word) - len(other)] == 1:
                    yield i, j
                j += 1
            last = other


def _near_in_shard(size: int, part: int, shared: str, own: list[str], counts: list[int]) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words, greatest count among them, which has it).  A pair that meets in
    several shards counts where its first difference lies."""
    bounds = part_bounds(size)
    start, width, at_end = bounds[part], bounds[part + 1] - bounds[part], part == len(bounds) - 2
    near: dict[int, list[int]] = {}
    for i, j in one_edit_apart(own):
        a, b = own[i], own[j]
        if len(a) > width and len(b) > width:
            continue  # these meet as words of their own size
        if at_end or a[:width] != b[:width]:
            near.setdefault(i, []).append(j)
            near.setdefault(j, []).append(i)
    whole = {i: shared[:start] + own[i] + shared[start:] for i in near}
    for i, others in near.items():
        best = min(others, key=lambda k: (-counts[k], whole[k]))
        yield whole[i], len(others), counts[best], whole[best]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near): for every distinct word that has any, the number of
    words one edit away and the commonest of them, by count and then by code points."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                rows = [(*s, n) for w, n in zip(part.column("word").to_pylist(), part.column("n").to_pylist()) for s in shards_of(w)]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["size", "part", "shared", "own", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(key: tuple | None) -> None:
            if len(own) > 1:
                found.extend(_near_in_shard(*key, own, counts))

        key, own, counts, found = None, [], [], []
        for batch in batches:
            for size, part, shared, its, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (size, part, shared) != key:
                    near(key)
                    key, own, counts = (size, part, shared), [], []
                own.append(its)
                counts.append(n)
            yield rows_of(found)
            found = []
        near(key)
        yield rows_of(found)

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)], ["word", "n_near", "near_n", "near"])

    keys = ["size", "part", "shared"]
    dealt = words.select("word", "n").mapInArrow(deal, SHARDED).repartition(*keys).sortWithinPartitions(*keys, "own")
    found = dealt.mapInArrow(scan, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms from each word ends.  Every round doubles the
    steps taken; a chain is short, as each form is several times as common as the last."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of the texts with at
    least LEAST_LETTERS letters and LEAST_OCCURRENCES occurrences.

    n_near counts the words one edit away.  The commonest of them, ties by code points, is
    the word's form if it is TIMES_AS_COMMON times as common; else form and form_n are NULL.
    root is the last of the forms that follow from the word, or the word itself.

    NULL and empty texts hold no words, repeated rows count each, and an empty table gives
    no rows.  Ids and other columns are not read.
    """
    words = word_counts(docs, text_col).checkpoint()
    joined = words.join(near_words(words), "word", "left")
    common = F.col("near_n") >= TIMES_AS_COMMON * F.col("n")
    variants = joined.select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near_n")).alias("form_n")
    ).checkpoint()
    roots = last_forms(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

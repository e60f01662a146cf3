"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all words of the examples, in which
terms that speak for the label weigh more.  An inverted index finds the exact nearest
examples by cosine; their votes, weighted by distance, give the score."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text, map_texts, slices

WORD = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths are terms as well if they speak for the label,
#: so that compounds and inflected forms share one with their stem.
STEMS = (4, 5, 6)
#: Labelled rows from which a model is fitted; more are sampled down to about this many.
MOST_EXAMPLES = 20_000
#: How much more a term weighs that speaks for the label.
TELLING_WEIGHT = 2.0
NEIGHBOURS = 11
#: Share of the examples from which a term counts as common.
COMMON = 0.1
#: Texts that are compared with the examples at a time.
TOGETHER = 32
#: Added to each distance; a copy of an example outvotes ten unlike ones.
NEAREST = 0.01
EXAMPLES = pa.schema({"doc_id": pa.int64(), "label": pa.int32(), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())})
#: Weight of the examples' overall rate beside the neighbours' votes.
PRIOR_WEIGHT = 1.0


def terms_of(word: str) -> list[str]:
    return [f"{word}$", *(word[:n] for n in STEMS if len(word) >= n)]


class TermCounter(dict):
    """Ids of a model's terms in each word, worked out once per word.  A term's id is the
    place of its 64-bit hash, as Spark computes it, among those of all terms."""

    LIMIT = 150_000

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes

    def learn(self, words: set[str]) -> None:
        """Look up the terms of all words that are not known yet, together."""
        new = list(words - self.keys())
        if len(self) + len(new) > self.LIMIT:
            self.clear()
            new = list(words)
        self.update(dict.fromkeys(new, ()))
        # the terms that `terms_of` lists, one kind at a time
        self._add(new, [f"{w}$" for w in new])
        for n in STEMS:
            longer = [w for w in new if len(w) >= n]
            self._add(longer, [w[:n] for w in longer])

    def _add(self, words: list[str], terms: list[str]) -> None:
        """Add to each word the id of its term, if the model has it."""
        if words and len(self.hashes):
            wanted = np.array([xxhash.xxh64_intdigest(t, 42) for t in terms], np.uint64).view(np.int64)
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            for k in np.flatnonzero(self.hashes[at] == wanted).tolist():
                self[words[k]] += (int(at[k]),)

    def count(self, texts: list[str | None]) -> list[dict[int, int]]:
        """How often each term occurs in each text.  Equal words of a text are counted
        first, so that a word's terms are added once, however often it repeats."""
        words = [Counter(WORD.findall((text or "").lower())) for text in texts]
        self.learn(set().union(*words))
        result = []
        for counted in words:
            counts: dict[int, int] = {}
            for word, n in counted.items():
                for i in self[word]:
                    counts[i] = counts.get(i, 0) + n
            result.append(counts)
        return result


class NeighbourIndex:
    """Inverted index over the examples, from each term to those that hold it.  Terms
    that many of them hold are rows of a matrix instead.  Weights are rounded to whole
    multiples of 1 / SCALE, so that sums are exact and equal texts get equal scores."""

    SCALE = (1 << 16) - 1

    def __init__(self, terms: np.ndarray, idf: np.ndarray, examples: pa.Table, rate: float):
        self.terms = terms
        self.idf, self.rate = idf, rate
        self.doc_ids, self.labels = (examples.column(c).to_numpy() for c in ("doc_id", "label"))
        held, counts = (examples.column(c).combine_chunks() for c in ("terms", "counts"))
        sizes = held.value_lengths().to_numpy(zero_copy_only=False)
        held, at = held.flatten().to_numpy(), np.repeat(np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes)
        weights = self.weigh(held, counts.flatten().to_numpy(), at).astype(np.uint16)
        order = np.argsort(held, kind="stable")
        # (example, weight) of each term's examples, side by side as they are read together
        self.postings = np.stack([at[order], weights[order]], axis=1)
        self.cuts = np.searchsorted(held[order], np.arange(len(terms) + 1))
        common = np.flatnonzero(np.diff(self.cuts) > len(sizes) * COMMON)
        self.row_of = np.full(len(terms), -1, np.int32)
        self.row_of[common] = np.arange(len(common))

    @cached_property
    def common(self) -> np.ndarray:
        """Weights of the common terms in each example, made where they are used."""
        terms = np.flatnonzero(self.row_of >= 0)
        matrix = np.zeros((len(terms), len(self.labels)))
        for row, t in enumerate(terms):
            part = slice(self.cuts[t], self.cuts[t + 1])
            matrix[row, self.postings[part, 0]] = self.postings[part, 1]
        return matrix

    def weigh(self, terms: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """TF-IDF weights of the terms of several texts; `at` tells each term's text."""
        weights = self.idf[terms] * (1 + np.log(counts))
        norms = np.sqrt(np.bincount(at, weights * weights))
        return np.rint(weights / norms[at] * self.SCALE)

    def similarities(self, texts: list[dict[int, int]]) -> np.ndarray:
        """Cosine of each text with each example."""
        sizes = [len(c) for c in texts]
        at = np.repeat(np.arange(len(texts)), sizes)
        terms = np.fromiter((t for c in texts for t in c), np.int64, len(at))
        weights = self.weigh(terms, np.fromiter((n for c in texts for n in c.values()), float, len(at)), at)
        rows = self.row_of[terms]
        shared = np.zeros((len(texts), len(self.common)))
        shared[at[rows >= 0], rows[rows >= 0]] = weights[rows >= 0]
        totals = shared @ self.common
        at, terms, weights = (x[rows < 0] for x in (at, terms, weights))
        starts, ends = self.cuts[terms], self.cuts[terms + 1]
        bounds = np.searchsorted(at, np.arange(len(texts) + 1))
        for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                found = np.concatenate([self.postings[i:j] for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist())])
                parts = np.repeat(weights[a:b], ends[a:b] - starts[a:b]) * found[:, 1]
                totals[n] += np.bincount(found[:, 0], parts, minlength=len(self.labels))
        return totals / self.SCALE**2

    def score(self, texts: list[dict[int, int]]) -> list[tuple[float, list[int]]]:
        """For each text, the share of positive votes among the nearest examples, ties
        by position, and their ids."""
        result: list[tuple[float, list[int]]] = [(self.rate, [])] * len(texts)
        filled = [n for n, c in enumerate(texts) if c]
        for start in range(0, len(filled), TOGETHER):
            part = filled[start : start + TOGETHER]
            for n, similar in zip(part, self.similarities([texts[n] for n in part])):
                least = np.partition(similar, -NEIGHBOURS)[-NEIGHBOURS] if len(similar) > NEIGHBOURS else 0
                found = np.flatnonzero((similar >= least) & (similar > 0))
                found = found[np.argsort(-similar[found], kind="stable")][:NEIGHBOURS]
                votes = 1 / (NEAREST + np.clip(1 - similar[found], 0, 1))
                share = (votes @ self.labels[found] + PRIOR_WEIGHT * self.rate) / (votes.sum() + PRIOR_WEIGHT)
                result[n] = float(share), self.doc_ids[found].tolist()
        return result


def _vocabulary(examples: DataFrame, positives: int, total: int) -> pa.Table:
    """(hash, n, telling) by hash: every word of the examples, and the word beginnings that
    speak for the label.  A term does so if most examples with it are positive, and
    more of them than chance allows for one of so many terms (log-likelihood ratio)."""

    def compute(part: pa.RecordBatch) -> list:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
            counts[label].update({t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)})
        terms = list(counts[0] | counts[1])
        return [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]

    counted = map_texts(examples, lambda: compute, "term string, without bigint, with bigint").groupBy("term")
    counted = counted.agg(F.sum("without").alias("n0"), F.sum("with").alias("n1")).checkpoint()
    share = positives / total
    both = F.col("n0") + F.col("n1")
    part = lambda n, p: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (both * p))).otherwise(0.0)
    ratio = 2 * (part("n1", share) + part("n0", 1 - share))
    least = 2 * math.log(max(counted.count(), 1) / 0.05)
    telling = (F.col("n1") > both * max(share, 0.5)) & (ratio >= least)
    kept = counted.where(telling | F.col("term").endswith("$"))
    return kept.select(F.xxhash64("term").alias("hash"), both.alias("n"), telling.alias("telling")).toArrow().sort_by("hash")


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most_examples: int = MOST_EXAMPLES) -> NeighbourIndex:
    """Index of labelled examples.

    `labels` holds doc_id and a 0/1 label; rows with a NULL in either are left
    out, and of repeated ids one counts.  About `most_examples` of them, chosen by
    a hash of the id, are looked up in `docs`, which bounds the model whatever the
    corpus size.  Without positive examples every score is the overall rate.
    """
    labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, most_examples / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    examples = id_and_text(docs).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    total, positives = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not positives or positives == total:
        rate = positives / total if total else 0.0
        return NeighbourIndex(np.zeros(0, np.int64), np.zeros(0), pa.Table.from_pylist([], EXAMPLES), rate)
    vocabulary = _vocabulary(examples, positives, total)
    terms = vocabulary.column("hash").to_numpy()

    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def start():
        counter = TermCounter(shared.value)

        def compute(part: pa.RecordBatch) -> list:
            counts = counter.count(part.column("text").to_pylist())
            return [part.column("doc_id"), part.column("label"), pa.array([list(c) for c in counts], pa.list_(pa.int32())), pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))]

        return compute

    vectors = map_texts(examples, start, "doc_id bigint, label int, terms array<int>, counts array<int>")
    found = vectors.where("size(terms) > 0").toArrow().sort_by("doc_id")
    idf = np.log(1 + total / vocabulary.column("n").to_numpy()) * np.where(vocabulary.column("telling").to_numpy(), TELLING_WEIGHT, 1)
    return NeighbourIndex(terms, idf, found, positives / total)


def score(docs: DataFrame, index: NeighbourIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, neighbours) for every row: how likely the label is, from 0
    to 1, and the ids of the examples that voted.  Texts that share no word with any
    example, among them NULL and empty ones, get the examples' overall rate and no
    neighbours.  Equal texts get equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def start():
        model = shared.value
        counter = TermCounter(model.terms)

        def compute(part: pa.RecordBatch) -> list:
            found = model.score(counter.count(part.column("text").to_pylist()))
            return [part.column("doc_id"), pa.array([s for s, _ in found], pa.float64()), pa.array([n for _, n in found], pa.list_(pa.int64()))]

        return compute

    return map_texts(id_and_text(docs, id_col, text_col), start, "doc_id bigint, score double, neighbours array<bigint>")


def rows_below(docs: DataFrame, index: NeighbourIndex, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns.  Each row
    meets its score where it is read, so nothing is joined.  Rows without a text or an id
    are judged like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        counter = TermCounter(model.terms)
        for batch in batches:
            for part in slices(batch, text_col):
                found = model.score(counter.count(part.column(text_col).to_pylist()))
                yield part.filter(pa.array([score < threshold for score, _ in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

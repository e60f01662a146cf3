"""Runs of words that repeat with a period, such as looping generated text.

Grams of growing length are sampled by their window minima.  In a run the sampled grams
come back at the distance of the period, so equal ones in a text propose a period, and
comparing the words around them tells the whole run.  Periods too short for the smallest
grams are found by comparing the text with itself at each distance."""

from __future__ import annotations

from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import as_bytes, id_and_text, map_texts, rolling

#: Fewest words of a run, and words of the smallest grams.
LEAST = 12
PERIODIC = np.uint64(1 << 63)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True."""
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest (`pick`) of every `width` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Which values are the least of some window of `width` values."""
    none = np.zeros(width - 1, values.dtype)
    return _slide(np.concatenate([none, _slide(values, width, np.minimum), none]), width, np.maximum) == values


def _agreement(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest range around a place in which each word equals the one `lag` later.
    Separators at both ends of the array stop it."""
    ends = []
    for way, here in ((1, at), (-1, at - 1)):
        step = 32
        while True:
            last = max(here + way * step, -1) if way < 0 else min(here + step, len(words) - lag)
            places = np.arange(here, last, way)
            other = np.flatnonzero(words[places] != words[places + lag])
            if len(other):
                ends.append(int(places[other[0]]))
                break
            here, step = last, step * 2
    return ends[1] + 1, ends[0]


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) in order, each range with its smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)]] if len(runs) else runs


def _between_neighbours(words: np.ndarray, runs: np.ndarray, least: int) -> list[np.ndarray]:
    """Runs with periods from `least` up to twice that, made of the end of one run and the
    start of the next one with the same short period, as in ababa|ababa."""
    found = []
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    close = (runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1])
    for (a0, a1, p), (b0, b1, _) in zip(runs[:-1][close].tolist(), runs[1:][close].tolist()):
        turned = np.lib.stride_tricks.sliding_window_view(words[a0 : a0 + 2 * p - 1], p)
        turn = next((t for t in np.flatnonzero(turned[:, 0] == words[b0]).tolist() if np.array_equal(turned[t], words[b0 : b0 + p])), None)
        if turn is not None:
            lags = np.arange(least + (b0 - a0 - turn - least) % p, 2 * least, p)
            low, high = np.maximum(a0, b0 - lags), np.minimum(a1, b1 - lags)
            lags, low, high = (x[high - low >= lags] for x in (lags, low, high))
            whole = (words[low - 1] != words[low - 1 + lags]) & (words[high] != words[high + lags])
            found.append(np.stack([low, high + lags, lags], 1)[whole])
    return found


def periodic_runs(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """All runs (start, end, smallest period) in an array of word numbers.

    `words` holds texts one after the other, with a number that occurs nowhere else
    before, between and after them; `text_of` tells each place's text."""
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(2 * LEAST, len(words))):
        starts, ends = _stretches(words[lag:] == words[:-lag])
        long = ends - starts >= max(LEAST - lag, lag)
        found.append(np.stack([starts[long], ends[long] + lag, np.full(long.sum(), lag)], 1))
    runs = _distinct(np.concatenate(found))

    size, longest = LEAST, int(np.bincount(text_of).max(initial=0))
    grams = rolling(words.astype(np.uint64), size)
    while 4 * size <= longest:
        # Grams that repeat within themselves recur too often to tell a longer period;
        # they give way to others, and the place where such a repetition breaks is sampled.
        short = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] - runs[:, 0] >= size)]
        inside = np.zeros(len(grams) + 1, np.int64)
        np.add.at(inside, short[:, 0], 1)
        np.add.at(inside, short[:, 1] - size + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        values = (grams >> np.uint64(1)) | np.where(inside, PERIODIC, np.uint64(0))
        sampled = window_minima(values, size) & ~inside
        sampled[short[:, 1] - size + 1] = True
        at = np.flatnonzero(sampled)
        at = at[np.argsort(values[at], kind="stable")]
        pairs = []
        for ahead in count(1):
            first, second = at[:-ahead], at[ahead:]
            same = (values[first] == values[second]) & (text_of[first] == text_of[second])
            if ahead == 1 and not same.any() and not len(short):
                return runs  # a longer period would have repeated a gram of this size
            near = same & (second - first < 4 * size)
            if not near.any():
                break
            far = near & (second - first >= 2 * size)
            pairs.append(np.stack([(second - first)[far], first[far]], 1))
        new = _between_neighbours(words, short, 2 * size)
        lag, done = 0, 0
        for its, place in sorted(map(tuple, np.concatenate(pairs).tolist())) if pairs else []:
            if its != lag or place >= done:
                start, done = _agreement(words, place, its)
                lag, done = its, max(done, place + 1)
                if done - start >= lag:
                    new.append(np.array([[start, done + lag, lag]]))
        runs = _distinct(np.concatenate([runs, *new]))
        mixed = grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:]
        grams = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        size *= 2
    return runs


def _measure(part: pa.RecordBatch) -> list:
    texts = [text.split() for text in as_bytes(part.column("text"))]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes + 1) - sizes  # a separator stands before each text
    numbers: dict[bytes, int] = {}
    words = np.arange(-1, -int(sizes.sum()) - len(texts) - 2, -1)
    text_of = np.repeat(np.arange(len(texts) + 1), np.append(sizes + 1, 1))
    for text, at in zip(texts, first.tolist()):
        words[at : at + len(text)] = [numbers.setdefault(w, len(numbers)) for w in text]
    runs = periodic_runs(words, text_of)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 1], -1)
    kept = np.cumsum(gone) == 0
    bounds = pa.array(np.searchsorted(runs[:, 0], np.append(first, len(words))), pa.int32())
    listed = [runs[:, 0] - first[text_of[runs[:, 0]]], runs[:, 1] - runs[:, 0], runs[:, 2]]
    collapsed = [b" ".join(compress(text, kept[at : at + len(text)].tolist())) for text, at in zip(texts, first.tolist())]
    return [
        part.column("doc_id"),
        pa.array(sizes),
        *(pa.ListArray.from_arrays(bounds, pa.array(x, pa.int64())) for x in listed),
        pa.array(collapsed, pa.binary()).cast(pa.string()),
    ]


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row.

    A run is a stretch of at least LEAST words, and of two periods, in which words one
    period apart are equal and which no neighbouring word continues; its period is the
    smallest such.  `runs` lists (start, length, period) by start and period, counted in
    words that ASCII white space separates.  `collapsed` keeps of each run the first
    period, with the words joined by one space.

    A NULL or empty text has no words, no runs and an empty `collapsed`.  Repeated rows are
    returned each, rows without an id too, and an empty table gives no rows.  A text is
    searched whole, however long; memory grows in proportion to the longest one.
    """
    schema = "doc_id bigint, n_words bigint, start array<bigint>, length array<bigint>, period array<bigint>, collapsed string"
    found = map_texts(id_and_text(docs, id_col, text_col), lambda: _measure, schema)
    return found.select("doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")

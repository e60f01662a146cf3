"""Periodic runs against a direct comparison of texts with themselves at every distance."""

import random

import numpy as np

from touchline.llm.jobs import periodic_run_digests
from touchline.llm.periodic import find_periodic_runs

SCHEMA = "doc_id long, text string, runs string, period int"


def _runs(words):
    """All runs as (start, length, smallest period)."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(12, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _made_up_texts(seed):
    pick = random.Random(seed)
    some = lambda most, kinds: [f"é{pick.randrange(kinds)}" for _ in range(pick.randrange(1, most))]
    for _ in range(60):
        unit, other = some(90, pick.choice([1, 2, 30])), some(4, 2)
        turned = (other * 40)[: pick.randrange(20, 110)]
        yield pick.choice([some(200, 2), some(5, 9) + unit * 4 + some(9, 9), turned + turned[::-1] + turned, (other * 15 + unit[:2]) * 3, unit * 2])


def test_runs_equal_a_direct_search(spark):
    texts = [*(" \n".join(words) for words in _made_up_texts(8)), "", None, " \t ", "a " * 11, "a " * 12]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "a b " * 6, "x", 1)]
    got = find_periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for row in got:
        words = (texts[row.doc_id] or "").split()
        runs = _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_a_very_long_text_with_a_long_period(spark):
    words = [str(w) for w in np.random.default_rng(1).integers(0, 50, 40_000)]
    text = " ".join(["x", *words, *words, *words[:100], "y"])
    (row,) = find_periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (1, 80_100, 40_000) in [tuple(r) for r in row.runs] and row.collapsed == " ".join(["x", *words, "y"])


def test_the_longest_run_is_reported_first_of_equals(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b c " * 6), (2, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in periodic_run_digests(docs).collect()}
    assert got == {1: (2, 0, 12, 1, 12_000), 2: (0, None, None, None, None)}


def test_empty_table(spark):
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0

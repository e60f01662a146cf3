"""Quality rules on repetition: how much of a text lies in repeated word runs
and repeated lines, measured with rolling hashes in numpy."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.texts import WordHashes, covered, id_and_text, map_texts, rolling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = b"#*$%&|<>"
#: Most share of a text's word characters that may lie in word runs, by run
#: length, that occur at least twice in it.
MOST_REPEATED = {5: 0.30, 6: 0.28, 8: 0.25, 10: 0.20}
#: Most share of a text's characters that may lie in lines equal to an earlier line.
MOST_IN_DUPLICATE_LINES = 0.20
BASE_RUN = 8
LEAST_WORDS = 20
MOST_REPEAT_PERCENT = 30

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " repeated_share double, dup_line_share double, base_failed boolean, kept boolean"
)


def repeated_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Words that lie in a run of `length` words found twice or more."""
    runs = rolling(hashes, length)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(hashes), bool)
    return covered(np.isin(runs, twice), length, len(hashes))


def measure(text: str, table: WordHashes) -> tuple:
    """Figures and verdict of one text, in the order of SCHEMA without the id."""
    words = WORD.findall(text)
    raw = text.encode()
    hashes = table.of([w.encode() for w in words])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    chars = int(lengths.sum())
    seen: set[str] = set()
    dup_lines = dup_chars = line_chars = 0
    for line in text.split("\n"):
        if WORD.search(line):
            line_chars += len(line)
            if line in seen:
                dup_lines += 1
                dup_chars += len(line)
            seen.add(line)
    repeats = {n: repeated_runs(hashes, n) for n in {BASE_RUN, *MOST_REPEATED}}
    shares = {n: float(lengths[repeats[n]].sum()) / max(chars, 1) for n in MOST_REPEATED}
    n_repeat = int(repeats[BASE_RUN].sum())
    dup_share = dup_chars / max(line_chars, 1)
    base_failed = len(words) < LEAST_WORDS or 100 * n_repeat > MOST_REPEAT_PERCENT * len(words)
    kept = not base_failed and dup_share <= MOST_IN_DUPLICATE_LINES and all(shares[n] <= most for n, most in MOST_REPEATED.items())
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), chars, symbols, dup_lines, n_repeat, max(shares.values()), dup_share, base_failed, kept


def repetition_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its repetition figures and whether it is kept.

    A NULL or empty text has no words, fails the base rule and is not kept.
    Repeated rows are judged alike, each by itself; an empty table gives no rows.
    """

    def start():
        table = WordHashes()

        def compute(part: pa.RecordBatch) -> list:
            rows = [measure(text or "", table) for text in part.column("text").to_pylist()]
            return [part.column("doc_id"), *map(list, zip(*rows))]

        return compute

    return map_texts(id_and_text(docs, id_col, text_col), start, SCHEMA)

"""Packing: every token keeps its place in exactly one sequence, and few sequences are used."""

import math
import random

import pytest
from tokenizers import Tokenizer

from touchline.llm import bpe, packing
from touchline.llm.jobs import word_tokenizer

SCHEMA = "doc_id long, text string, length int, offset int"


def test_sequences_hold_every_document_once(spark):
    pick = random.Random(6)
    # made up: signs, digits, other scripts and written-out special tokens
    words = ["It's", "don't", "Straße,", "ÉTÉ", "x²", "日本", "12.5", "«a»", "<|endoftext|>b", "ok", "café́", "ΑΣ"]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 3, 9, 40]))) for _ in range(300)] + ["", None, "ok " * 700, "ok " * 49]
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    packed = packing.pack(packing.token_pieces(docs, word_tokenizer(), capacity=50), capacity=50)
    tokenizer = Tokenizer.from_file(word_tokenizer())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    encoded = spark.createDataFrame(list(ids.items()), "doc_id long, ids array<int>")
    sequences = {r.sequence_id: r.ids for r in packing.sequence_ids(packed, encoded).collect()}
    rows = packed.collect()
    for r in rows:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == ids[r.doc_id][r.start : r.start + r.length]
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) == sum(map(len, sequences.values()))
    assert max(map(len, sequences.values())) <= 50
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / 50) + 1


def test_repeated_rows_and_missing_ids_are_placed_each(spark):
    docs = spark.createDataFrame([(1, "ok", 1, 1)] * 5 + [(None, "ok", 1, 1)] * 5, SCHEMA)
    rows = packing.pack(packing.token_pieces(docs, word_tokenizer(), capacity=4), capacity=4).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 10 and len({r.sequence_id for r in rows}) == 5


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_best_fit(seed):
    """The same gaps as when the pieces are placed one by one."""
    pick = random.Random(seed)
    lengths = sorted((pick.choice([pick.randrange(1, 101), pick.randrange(1, 20), 7]) for _ in range(2000)), reverse=True)
    gaps = []
    for length in lengths:
        gap = min((g for g in gaps if g >= length), default=None)
        gaps.remove(gap) if gap else None
        gaps.append((gap or 100) - length)
    filled: dict[int, int] = {}
    counts = {n: lengths.count(n) for n in set(lengths)}
    rows = packing.plan(counts, 100).tolist()
    for k, (length, rank, per, sequence, offset) in enumerate(rows):
        end = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else counts[length]
        for n in range(end - rank):
            at = sequence + n // per
            assert filled.get(at, 0) == offset + n % per * length
            filled[at] = filled.get(at, 0) + length
    assert sorted(100 - f for f in filled.values()) == sorted(gaps)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack(packing.token_pieces(none, word_tokenizer())).count() == 0
    assert bpe.encode(none, word_tokenizer()).count() == 0

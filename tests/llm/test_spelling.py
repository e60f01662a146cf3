"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from touchline.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def _one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    common = ["".join(pick.choices("abé", k=pick.choice([7, 8, 8, 13, 60]))) for _ in range(40)]  # made-up words
    words = common * 25
    for word in common * 3:
        at = pick.randrange(len(word))
        words += [word[:at] + pick.choice(["", "a", word[at] + "b"]) + word[at + 1 :]] * pick.randrange(1, 4)
    words += ["Straßen"] * 200 + ["straßeen"] * 20 + ["strassen", "straßeeen", "STRAßEEEN"]
    pick.shuffle(words)
    texts = [", ".join(words[k::9]) for k in range(9)] + ["", None, "123 _"]
    rows = [(i % 4 or None, t, "x", 1) for i, t in enumerate(texts)]
    counts = {w: n for w, n in Counter("".join(c.lower() if c.isascii() else c for c in w) for w in words).items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if _one_edit_apart(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected
    assert got["straßeeen"][:2] == ("straßeen", "straßen") and sum(f is not None for f in form.values()) > 20


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0

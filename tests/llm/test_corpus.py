"""Corpus operators on small made-up texts against direct computations, odd rows
included: NULL and empty texts, repeated rows, and columns with clashing names."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import blocks, bpe, contamination, lines, pages, passages, repetition, simhash, substrings, toxicity
from touchline.llm.jobs import word_tokenizer
from touchline.llm.toolcalls import call_levels, link_tool_calls

SCHEMA = "doc_id long, text string, block int, score string"


def _made_up_texts():
    """Random words in which passages of 30 words come back in several texts."""
    pick = random.Random(5)
    words = [f"w{i}é" for i in range(60)]
    shared = [" ".join(pick.choices(words, k=30)) for _ in range(3)]
    texts = [" ".join([*pick.choices(words, k=pick.randrange(25)), pick.choice(shared), *pick.choices(words, k=9)]) for _ in range(25)]
    return [*texts, texts[3], "", None, " \n ", "one", "Ab cd\nAb cd\n" * 9]


@pytest.fixture(scope="module")
def texts():
    return _made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 700)
    monkeypatch.setattr(blocks, "SHARD_BYTES", 1500)


def test_passages_lose_what_starts_earlier(docs, texts, small_blocks):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.dedup_passages(docs).collect()}
    assert got == expected and sum(e[2] for e in expected.values()) > 100


@pytest.mark.parametrize("most_sorted", [20_000, 2])
def test_substrings_lose_every_occurrence(docs, texts, small_blocks, most_sorted):
    size, raw = 60, [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + size] for b in raw for i in range(len(b) - size + 1))
    expected = {}
    for n, b in enumerate(raw):
        gone = {k for i in range(len(b) - size + 1) if counts[b[i : i + size]] > 1 for k in range(i, i + size)}
        expected[n] = bytes(x for k, x in enumerate(b) if k not in gone)
    got = {r.doc_id: bytes(r.kept) for r in substrings.dedup_substrings(docs, size, most_sorted=most_sorted).collect()}
    assert got == expected and any(0 < len(e) < len(b) for e, b in zip(expected.values(), raw))


def test_substrings_go_whatever_order_the_rows_arrive_in(spark, docs, texts):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(random.SystemRandom().sample(range(batch.num_rows), batch.num_rows))

    plain = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    restless = plain.mapInArrow(shuffled, plain.schema)  # another order at every reading
    expected, got = ({r.doc_id: bytes(r.kept) for r in substrings.dedup_substrings(d, 60).collect()} for d in (docs, restless))
    assert got == expected


def test_lines_lose_repeated_windows(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "a\nb\nc\nq\na\nb\nc"), (6, "a\nb\nc\nq\na\nb\nc")]
    got = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text", "n_removed")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "a\nb\nc\nd", 0), (2, "x\ny", 4), (3, "b\nc", 0), (4, None, 0), (5, "", 0), (6, "q", 6), (6, "q", 6)], key=str)


def test_lines_of_texts_that_share_an_id_or_have_none(spark):
    pick = random.Random(8)  # made-up lines; a third of the rows have no id, others share one
    rows = [(pick.choice([None, 1, 2, 3, i]), "\n".join(pick.choices("abcd ", k=pick.randrange(12)))) for i in range(4, 60)]
    rows += [*rows[:5], (None, "u v w\na\nb"), (None, None), (None, "")]
    signed = lambda t: (h := xxhash.xxh64_intdigest(t.encode(), 42)) - (h >> 63 << 64)
    seen, expected = set(), {}
    for doc, text in sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0] is not None, r[0], signed(r[1]))):
        split, gone = text.split("\n"), set()
        for at in range(len(split) - 2):
            window = tuple(split[at : at + 3])
            if "".join(window).strip():
                gone |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
        expected[doc, text] = "\n".join(x for k, x in enumerate(split) if k not in gone)
    kept = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.row.doc_id, r.row.text, r.text) for r in kept) == Counter((d, t, expected.get((d, t))) for d, t in rows)
    assert sum(r.n_removed for r in kept) > 50


def test_near_duplicates_reach_over_links(docs, texts):
    prints = [simhash.fingerprint((t or "").encode(), 4) & simhash.ALL_BITS for t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 12) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, radius=12).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_bpe_equals_the_tokenizer_on_whole_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_tokenizer())
    # invented to hold special tokens, other white space, marks and final sigmas
    odd = ["It's ΑΣ ΑΣ. 12x y é   İ", "a<|endoftext|>b <|startoftext|>", "", None, "日本 語!? 🙂🙂", "don't\r\n\tSTOP"]
    encoded = bpe.encode(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), word_tokenizer())
    got = {r.doc_id: (r.kept, r.decoded) for r in bpe.decode(encoded.withColumn("kept", F.col("ids")), word_tokenizer()).collect()}
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]
    assert got == {i: (x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)}


def test_repetition_rules(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    rows = [(1, clean), (2, "a b c d e f g h " * 6), (3, None), (4, clean + "\n" + clean)]
    got = {r.doc_id: (r.n_words, r.n_repeat_words, r.n_dup_lines, r.kept) for r in repetition.repetition_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (40, 0, 0, True), 2: (48, 48, 0, False), 3: (0, 0, 0, False), 4: (80, 80, 1, False)}


def test_benchmark_phrases_are_found_word_for_word(spark):
    phrase = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Zero {phrase.upper()}, twelve"), (2, phrase.replace("five", "5")), (3, None), (4, "so Short É it"), (5, "short é")], "doc_id long, text string")
    items = spark.createDataFrame([(7, phrase), (8, "short, É"), (9, None), (10, "")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, sorted((m.start, m["size"], m["items"][0]) for m in r.exact)) for r in contamination.find_passages(docs, items).collect()}
    assert got == {1: (13, [(1, 10, "7"), (2, 10, "7")]), 2: (11, []), 3: (0, []), 4: (4, [(1, 2, "8")]), 5: (2, [])}


def test_toxicity_holds_on_unseen_documents(spark):
    pick = random.Random(3)  # made-up words; "grumblix" stands for abuse
    text = lambda bad: " ".join([*(f"w{pick.randrange(300)}" for _ in range(30)), *(["grumblix"] if bad else [])])
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300)) and scores[900] == scores[901] < 0.5


def test_terms_are_looked_up_once_for_each_word_of_a_text(monkeypatch):
    class Lookups(toxicity.TermCounter):
        made = 0

        def __getitem__(self, word):
            Lookups.made += 1
            return super().__getitem__(word)

    terms = ["red$", "redd", "reddish$", "sky$"]
    hashes = np.sort(np.array([xxhash.xxh64_intdigest(t, 42) for t in terms], np.uint64).view(np.int64))
    place = {t: int(np.searchsorted(hashes, np.uint64(xxhash.xxh64_intdigest(t, 42)).view(np.int64))) for t in terms}
    counter = Lookups(hashes)
    texts = ["Red sky, red " * 50, None, "reddish 1red_red unknown"]
    expected = [{place["red$"]: 100, place["sky$"]: 50}, {}, {place["reddish$"]: 1, place["redd"]: 1, place["red$"]: 2}]
    assert counter.count(texts) == expected
    assert Lookups.made < 20  # the first text alone has 150 words
    monkeypatch.setattr(toxicity.TermCounter, "LIMIT", 2)  # known words are forgotten, counts stay
    assert counter.count(texts[2:]) + counter.count(texts[:2]) == [expected[2], *expected[:2]]


def test_toxicity_of_copies_without_telling_words(spark):
    pick = random.Random(4)  # made-up words; five of each text are its own
    texts = [" ".join([*(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{c}" for c in "qrstu"), *pick.choices(["und", "oder", "aber"], k=9)]) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[0]), (101, texts[1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(60)], "doc_id long, toxic int")
    scores = {r.doc_id: (r.score, r.neighbours[0]) for r in toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 100").collect()}
    assert scores[100][0] >= 0.5 > scores[101][0] and [scores[i][1] for i in (100, 101)] == [0, 1]


def test_main_text_of_pages(spark):
    menu = "<div>Home</div><div>About us</div>"
    rows = [
        (1, "http://a.example/x/1", f"{menu}<p>First&amp; <b>story</b>\n here</p><footer>end</footer>"),
        (2, "http://a.example/x/2", f"{menu}<p>Second<br>story</p><div class='ad'>Buy <i>now</i></div>"),
        (3, "http://b.example/", "<nav><a>Home</a></nav><article><h1>T</h1><p>1 < 2</article><p>after"),
        (4, None, None),
    ]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "First& story here", 2: "Second story", 3: "T\n1 < 2\nafter", 4: ""}


def test_cards_and_comments_are_no_main_text(spark):
    rows = [
        (1, "http://a.example/1", "<aside>More<article><p>Card</p></article></aside><article><p>Story</p><article class='comment'>Nice!</article><p>End</p></article>"),
        (2, "http://b.example/1", "<div class='market-share'><p>Shares rose.</p></div><div class='share box'>Send</div>"),
        (3, "http://c.example/1", "<nav><a>Home</a><article><p>Story</p></article>"),  # the menu is left open
        (4, "http://d.example/1", "<div>Log in</div><h1>One</h1><p>first</p><div>Imprint</div>"),
        (5, "http://d.example/2", "<div>Log in</div><h1>Two</h1><p>second</p><div>Imprint</div>"),
    ]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Story\nEnd", 2: "Shares rose.", 3: "Story", 4: "One\nfirst", 5: "Two\nsecond"}


def test_call_levels_equal_a_plain_ordering(spark):
    pick = random.Random(6)  # invented calls: chain, ladder, circle with followers, unknown call, and random uses
    uses = {(1, f"c{i}"): [f"c{i - 1}"] if i else [] for i in range(300)}
    uses |= {(2, f"c{i}"): [f"c{k}" for k in (i - 1, i - 2) if k >= 0] for i in range(8)}
    uses |= {(3, "a"): ["b"], (3, "b"): ["c"], (3, "c"): ["a", "e"], (3, "d"): ["a"], (3, "e"): [], (3, "f"): ["none"], (3, "g"): ["f", "e"], (3, "h"): ["h"]}
    uses |= {(4, f"c{i}"): [f"c{pick.randrange(i)}" for _ in range(pick.randrange(4))] if i else [] for i in range(60)}
    expected, size = {}, -1
    while len(expected) > size:
        size = len(expected)
        for (conv, call), used in uses.items():
            if all((conv, u) in expected for u in used):
                expected[conv, call] = max((expected[conv, u] + 1 for u in used), default=0)
    calls = [(*k, " ".join(f"${{{u}}}" for u in used) if used else None) for k, used in uses.items()]
    got = call_levels(spark.createDataFrame([*calls, calls[5]], "conv_id long, call_id string, arguments string")).collect()
    assert {(r.conv_id, r.call_id): r.level for r in got} == expected and len(got) == len(expected)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # invented calls: b uses a; c and d use each other; e has a wrong type; z was never called
    calls = [(1, "b", 1, "f", '{"q":"${a}"}'), (1, "a", 2, "f", '{"z":1,"q":"x"}'), (1, "c", 3, "f", '{"q":"${d}"}'), (1, "d", 4, "f", '{"q":"${c}"}'), (1, "e", 5, "f", '{"q":5}'), (1, "g", 6, "h", "{}"), (None, "a", 1, "f", "{}")]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string"),
        spark.createDataFrame([(1, "a", "A"), (1, "z", "Z")], "conv_id long, call_id string, content string"),
        spark.createDataFrame([("f", "q", "string", True)], "tool string, parameter string, type string, required boolean"),
        spark.createDataFrame([(1, 0, "system", "Be brief.")], "conv_id long, turn long, role string, content string"),
    ).collect()
    assert {r.call_id: (r.level, r.status) for r in linked} == {
        "a": (0, "ok"), "b": (1, "no result"), "c": (None, "unresolved"), "d": (None, "unresolved"), "e": (0, "bad arguments"), "g": (0, "unknown tool"), "z": (None, "no call"), None: (0, "message"),
    }
    assert {r.call_id: r.record for r in linked}["a"] == '{"arguments":{"q":"x","z":1},"id":"a","result":"A","tool":"f"}'
    assert {r.record for r in linked if r.status in ("no call", "message")} == {'{"id":"z","result":"Z"}', '{"content":"Be brief.","role":"system"}'}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    results = [passages.dedup_passages(none), substrings.dedup_substrings(none), lines.dedup_lines(none), simhash.near_duplicates(none), repetition.repetition_quality(none)]
    assert [r.count() for r in results] == [0] * 5

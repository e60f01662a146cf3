"""Every stage of the corpus pipeline over small made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "the quick brown fox jumps over the lazy dog near the old river bank"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    pick = random.Random(1)
    words = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    texts = {i: words(40) + (" grumblix" if i % 5 == 0 else "") for i in range(100)}  # "grumblix" stands for abuse
    lines = "\n".join(words(6) for _ in range(4))
    texts |= {101: f"{words(20)}\n{lines}", 102: f"{words(20)}\n{lines}", 103: texts[1], 104: f"{words(9)} {ITEM}", 105: "", 106: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(None, words(30), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("a", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    assert ids(docs) - ids(stages["toxicity"](spark, docs, folder)) == {i for i in range(100) if i % 5 == 0}
    cut = {r.doc_id: r for r in stages["line_dedup"](spark, docs, folder).collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert {i for i in before if cut[i].text != before[i].text} == {102} and cut[102].text.count("\n") == 0
    assert ids(docs) - ids(stages["near_duplicates"](spark, docs, folder)) == {103, 106}  # 105 and 106 are both empty
    assert ids(docs) - ids(stages["decontamination"](spark, docs, folder)) == {104}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_run_returns_tokens(spark, folder):
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(tokens) == {None, *range(100), 101, 102, 105} - {i for i in range(100) if i % 5 == 0}
    assert len(tokens[1].tokens) > 40 and tokens[105].decoded == ""

"""Benchmark passages in training texts, found with a positional inverted index
in DataFrame operations only.

Every run of WINDOW words of a benchmark item is a phrase.  The index stores the
positions of each phrase's rarest words in the corpus; lists shifted by the words'
offsets in the phrase are intersected, and what is left is compared word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Tables of benchmark words and phrases up to this many rows are broadcast.
MOST_BROADCAST = 200_000


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD), "")


def _beside(small: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if it is small by count."""
    return F.broadcast(small) if small.count() <= MOST_BROADCAST else small


def phrases(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(phrase, items): every window of the items once, with the ids that hold it.
    An item of fewer words is one phrase; one without words gives none."""
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    runs = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("phrase"))
    return runs.groupBy("phrase").agg(F.collect_set("item").alias("items"))


def index_words(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positional index of the given terms: (term, at_id, pos) for each occurrence."""
    tokens = docs.select(F.col("doc_id").alias("at_id"), F.posexplode(words_of(F.col("text"))).alias("pos", "term"))
    return tokens.join(_beside(terms), "term", "left_semi")


def candidates(docs: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """(at_id, start, phrase, items) where the two rarest words of a phrase stand as
    far apart as in it, give or take `slop` words."""
    wanted = wanted.withColumn("phrase_id", F.xxhash64("phrase")).checkpoint()
    placed = wanted.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    counts = index_words(docs, placed.select("term").distinct().checkpoint()).groupBy("term").count()
    ranked = placed.join(counts, "term", "left").groupBy("phrase_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "term"))).alias("ranked")
    )
    # a phrase of one word is looked up by that word alone
    rare = ranked.where("ranked[0].n > 0").select("phrase_id", F.col("ranked")[0].alias("a"), F.coalesce(F.get("ranked", F.lit(1)), F.col("ranked")[0]).alias("b")).checkpoint()
    terms = rare.select(F.explode(F.array("a.term", "b.term")).alias("term")).distinct().checkpoint()
    postings = index_words(docs, terms).checkpoint()

    def shifted(which: str) -> DataFrame:
        places = rare.select("phrase_id", F.col(f"{which}.term").alias("term"), F.col(f"{which}.offset").alias("offset")).checkpoint()
        return postings.join(_beside(places), "term").select("phrase_id", F.coalesce("at_id", F.lit(0)).alias("id"), F.col("at_id").isNull().alias("no_id"), (F.col("pos") - F.col("offset")).alias("start"))

    if slop:
        second = shifted("b").withColumn("start", F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop)))
    else:
        second = shifted("b")
    both = shifted("a").join(second.distinct(), ["phrase_id", "id", "no_id", "start"], "left_semi").distinct()
    found = both.where("start >= 0").join(_beside(wanted), "phrase_id")
    return found.select(F.when(~F.col("no_id"), F.col("id")).alias("at_id"), "start", "phrase", "items")


def find_passages(docs: DataFrame, benchmark: DataFrame, slop: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, exact and near.

    `exact` lists the places (start, size, items) where a phrase of the benchmark
    occurs word for word; `near` those where only its two rarest words stand where
    they should, within `slop` words.  NULL and empty texts have no words and no
    matches, an empty benchmark matches nothing, and repeated rows get equal
    results; rows that repeat an id must repeat its text.
    """
    docs = id_and_text(docs, id_col, text_col)
    places = candidates(docs, phrases(benchmark), slop).groupBy("at_id").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("places"))
    joined = docs.join(places, F.col("doc_id").eqNullSafe(F.col("at_id")), "left").select("doc_id", words_of(F.col("text")).alias("words"), "places")
    same = lambda p: F.slice("words", (p["start"] + 1).cast("int"), F.size(p["phrase"])) == p["phrase"]
    found = lambda test: F.coalesce(
        F.transform(F.filter("places", test), lambda p: F.struct(p["start"].alias("start"), F.size(p["phrase"]).alias("size"), p["items"].alias("items"))), F.array()
    )
    return joined.select("doc_id", F.size("words").cast("bigint").alias("n_words"), found(same).alias("exact"), found(lambda p: ~same(p)).alias("near"))

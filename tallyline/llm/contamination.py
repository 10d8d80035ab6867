"""Finding passages of a benchmark in a training corpus with an inverted index.

The corpus is read once: each place where it holds a word of the benchmark is
stored as a posting. A phrase of the benchmark is then looked up by its rarest
words. Each place of the rarest one says where the phrase would start, and only
starts on which the places of the next one agree are compared in full. The
same postings show where the rarest words of a phrase stand near each other, as
in passages that someone has edited.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

PHRASE_WORDS = 10
# So many of a phrase's rarest words are kept to look up: two find the whole phrase, all of them one whose words are near.
RAREST = 3
NEAR_WORDS = 20
# Documents are told apart by as many classes of their hash where all tasks need a list of them; this bounds the list.
CLASSES = 1 << 20
DOCUMENT = ["doc_key", "version"]
_NO_ID = -(1 << 63)  # stands for a null doc_id
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = "".join(c for c in map(chr, range(0x80)) if not c.isalnum())


def words_of(text: Column | str) -> Column:
    """The words of a text in order: runs of digits, letters and other characters beyond ASCII, with A-Z in lower case."""
    spaced = F.translate(text, _BETWEEN + _LETTERS, " " * len(_BETWEEN) + _LETTERS.lower())
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def _key(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)).alias("doc_key"), F.xxhash64(docs["text"]).alias("version")]


def document_id() -> Column:
    """The doc_id that a doc_key stands for."""
    return F.when(F.col("doc_key") != _NO_ID, F.col("doc_key")).alias("doc_id")


class Index(NamedTuple):
    """Postings of a corpus, and the phrases to look for in it."""

    postings: DataFrame  # doc_key, version, position, word; the end of a document is posted as an empty word
    phrases: DataFrame  # phrase (its number), words, items (which hold it)
    rarest: DataFrame  # phrase, length, lists (how many words are looked up), and for each: word, place from the rarest, offset in the phrase


def build_index(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> Index:
    """Index ``docs`` (doc_id, text) by the words of ``benchmark`` (item_id, text).

    Every run of ``phrase_words`` words of an item is a phrase; an item of fewer
    words is one phrase, and one without words none. Texts may be null, doc_ids
    null or repeated; rows that are equal in both count as one document. The
    tables lie in the session's shared folder.
    """
    folder = new_run_dir(docs.sparkSession, "contamination")
    items = benchmark.select("item_id", words_of("text").alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - phrase_words, F.lit(0))
    runs = items.select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, phrase_words))).alias("words"))
    phrases = write_table(
        runs.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(F.monotonically_increasing_id().alias("phrase"), "words", "items"),
        f"{folder}/phrases",
    )
    words = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    # Spark sends the vocabulary to all tasks if its files are small enough, else both sides travel by word.
    vocabulary = write_table(words.select("word").union(docs.sparkSession.range(1).select(F.lit(""))).distinct(), f"{folder}/vocabulary")
    posted = docs.select(*_key(docs), F.posexplode(F.array_append(words_of("text"), "")).alias("position", "word"))
    postings = write_table(posted.join(vocabulary, "word").select(*DOCUMENT, "position", "word"), f"{folder}/postings")
    counts = postings.groupBy("word").agg(F.count("*").alias("n"))
    by_rarity = Window.partitionBy("phrase").orderBy("n", "word")
    distinct = words.groupBy("phrase", "length", "word").agg(F.min("offset").alias("offset"))
    # A phrase with a word that the corpus lacks isn't there.
    known = distinct.join(counts, "word", "left").withColumn("missing", F.max(F.col("n").isNull()).over(Window.partitionBy("phrase")))
    ranked = known.where("not missing").withColumn("place", F.row_number().over(by_rarity)).where(F.col("place") <= RAREST)
    lists = F.count("*").over(Window.partitionBy("phrase")).alias("lists")
    rarest = write_table(ranked.select("phrase", "length", lists, "word", "place", "offset"), f"{folder}/rarest")
    return Index(postings, phrases, rarest)


def phrase_matches(index: Index, docs: DataFrame) -> DataFrame:
    """Every place where a document holds a phrase, once: ``doc_key, version, start, length, phrase``."""
    first = index.rarest.where("place = 1").select("phrase", "length", "lists", "word", "offset")
    start = F.col("position") - F.col("offset")
    starts = index.postings.join(first, "word").select(*DOCUMENT, start.alias("start"), "phrase", "length", "lists").where("start >= 0")
    second = index.rarest.where("place = 2").select("phrase", F.col("word").alias("next"), F.col("offset").alias("further"))
    # The next word's postings aren't copied for every phrase that has it; each start asks for one of them.
    asked = starts.join(second, "phrase", "left").withColumn("position", F.col("start") + F.col("further"))
    posted = index.postings.join(second.select("next").distinct(), F.col("word") == F.col("next"), "left_semi").withColumnRenamed("word", "next")
    agreed = asked.join(posted.withColumn("there", F.lit(True)), [*DOCUMENT, "position", "next"], "left").where("there or lists = 1")
    folder = new_run_dir(docs.sparkSession, "contamination-places")
    places = write_table(agreed.groupBy(DOCUMENT).agg(F.collect_set(F.struct("phrase", "start", "length")).alias("places")), folder)
    # Few documents have such places, so texts are chosen by class before any of them travel.
    kind = F.pmod(F.xxhash64(*DOCUMENT), F.lit(CLASSES)).alias("class")
    texts = docs.select(*_key(docs), "text").withColumn("class", kind).join(F.broadcast(places.select(kind).distinct()), "class", "left_semi")
    texts = texts.join(places, DOCUMENT).dropDuplicates(DOCUMENT).select(*DOCUMENT, "places", words_of("text").alias("w"))
    there = F.transform("places", lambda p: F.struct(p["phrase"].alias("phrase"), p["start"].alias("start"), F.slice("w", p["start"] + 1, p["length"]).alias("words")))
    compared = texts.select(*DOCUMENT, F.inline(there)).join(index.phrases.select("phrase", "words"), ["phrase", "words"])
    return compared.select(*DOCUMENT, "start", F.size("words").alias("length"), "phrase")


def near_matches(index: Index, within: int = NEAR_WORDS) -> DataFrame:
    """Places of a phrase's rarest word with its next rarest ones at most ``within`` words away, in any order.

    ``doc_key, version, position, phrase``, once each. The words of a phrase
    that is there in full are near, too, if ``within`` is no less than its length.
    """
    lists = index.postings.join(index.rarest, "word").select(*DOCUMENT, "phrase", "lists", "place", "position").distinct()
    # Places are dealt to stretches of the document, so that only neighbours meet.
    stretch = F.floor(F.col("position") / within)
    first = lists.where("place = 1").select("*", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch")).drop("place")
    other = lists.where("place > 1").select(*DOCUMENT, "phrase", "place", F.col("position").alias("at"), stretch.alias("stretch"))
    close = F.when(F.abs(F.col("at") - F.col("position")) <= within, F.col("place"))
    agreed = first.join(other, [*DOCUMENT, "phrase", "stretch"], "left").groupBy(*DOCUMENT, "phrase", "lists", "position").agg(F.count_distinct(close).alias("others"))
    return agreed.where("others = lists - 1").select(*DOCUMENT, "position", "phrase")


def document_matches(index: Index, docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_words, n_hit, items``.

    n_hit counts the words inside any phrase of the benchmark; items are the
    item_ids whose phrases occur, in the order of their texts.
    """
    matches = write_table(phrase_matches(index, docs), new_run_dir(docs.sparkSession, "contamination-matches"))
    runs = matches.groupBy(*DOCUMENT, "start").agg(F.max("length").alias("length"))
    before = Window.partitionBy(*DOCUMENT).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    hits = runs.select(*DOCUMENT, fresh.alias("fresh")).groupBy(DOCUMENT).agg(F.sum("fresh").alias("n_hit"))
    held = matches.select(*DOCUMENT, "phrase").distinct().join(index.phrases, "phrase").select(*DOCUMENT, F.explode("items").alias("item"))
    items = held.groupBy(DOCUMENT).agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    ends = index.postings.where("word = ''").select(*DOCUMENT, F.col("position").cast("long").alias("n_words"))
    result = ends.join(hits.join(items, DOCUMENT, "left"), DOCUMENT, "left")
    return result.select(document_id(), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))

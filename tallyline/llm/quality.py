"""Quality rules for documents, in DataFrame expressions only.

Plain counts reject texts that are too short or repeat themselves. What they
pass is judged by how far its characters and common words are from those of
real text: the document's histogram of character classes and of common words
is compared with that of each language by Jensen-Shannon distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
# Histograms of shorter texts say too little about them.
LEAST_WORDS_TO_COMPARE = 50
MOST_CHARACTER_DISTANCE = 0.32
MOST_WORD_DISTANCE = 0.32

WHITE_SPACE = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"
# Frequent function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "una"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
# What is left of a text without white space and lower-case letters is counted by these;
# each pattern is what to remove to leave a class of characters.
PLAIN = r"[\x20\x09-\x0Da-z]+"
SYMBOLS = r"[^#*$%&|<>]+"
OTHER_CLASSES = {"upper": r"[^A-Z]+", "digit": r"[^0-9]+", "point": r"[^.,;:!?'\"()-]+", "symbol": SYMBOLS}


def _left(text: Column, removed: str) -> Column:
    """Characters of ``text`` after all that matches is removed."""
    return F.char_length(F.regexp_replace(text, removed, "")).cast("long")


def _repeated_words(windows: Column, width: int) -> Column:
    """Words in windows that occur more than once; ``windows`` holds a hash per word position."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(places: Column) -> Column:
        same = F.filter(
            places,
            lambda s, i: (s["h"] == F.get(places, i + 1)["h"]).eqNullSafe(True)
            | ((i > 0) & (s["h"] == F.get(places, F.greatest(i - 1, F.lit(0)))["h"])),
        )
        return F.array_sort(F.transform(same, lambda s: s["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    # One-element arrays carry each step's result to the next, so it is worked out once.
    through = F.transform(F.transform(F.array(placed), starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), through[0]).otherwise(0).cast("long")


def measure(docs: DataFrame, *kept: str) -> DataFrame:
    """All that is counted in each document of ``docs`` (text, lang), beside its ``kept`` columns.

    characters and common are histograms: lower-case and other letters,
    then each class of characters; each common word, then all other words.
    """
    size = F.lit(REPEAT_WINDOW)
    first = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    windows = F.transform(first, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(REPEAT_WINDOW)]))
    text = (
        docs.select(F.struct(*kept).alias("row"), "lang", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
        .withColumn("rare", F.regexp_replace("text", PLAIN, ""))
        .withColumn("found", F.filter("words", lambda w: w.isin(WORDS)))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", windows)
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(VISIBLE)))
    )
    word_chars = F.char_length(F.array_join("words", ""))
    classes = [_left(F.col("rare"), pattern) for pattern in OTHER_CLASSES.values()]
    words = [F.size("found") - F.size(F.array_remove("found", w)) for w in WORDS]
    counted = text.select(
        "row", "lang",
        F.size("words").cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        _left(F.col("rare"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows"), REPEAT_WINDOW).alias("n_repeat_words"),
        F.char_length("rare").cast("long").alias("rare"),
        F.array(*classes).alias("classes"),
        F.array(*words, F.size("words") - F.size("found")).cast("array<bigint>").alias("common"),
    )
    letters = F.array(F.col("word_chars") - F.col("rare"), F.col("rare") - _total("classes"))
    return counted.select(
        *[c for c in counted.columns if c not in ("rare", "classes")], F.concat(letters, "classes").alias("characters")
    )


def _total(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)


def language_references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Shares of character classes and of common words in all documents of each known language.

    At most one small row per language of COMMON_WORDS comes to the driver.
    """
    known = measured.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= LEAST_WORDS_TO_COMPARE))
    sizes = {"characters": len(OTHER_CLASSES) + 2, "common": len(WORDS) + 1}
    sums = [F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in sizes.items()]
    rows = known.groupBy("lang").agg(*sums).collect()
    return [tuple([x / max(1, sum(row[c])) for x in row[c]] for c in sizes) for row in rows]


def _letters_together(shares: list) -> list:
    """Entries of a histogram of characters with all letters as one class."""
    lower, other, upper, *rest = shares
    return [lower + other + upper, *rest]


def _distance(counts: str | Column, total: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram from reference shares; ``total`` is the sum of its counts."""

    def part(n: Column, q: Column) -> Column:
        p = n / F.greatest(total, F.lit(1))
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    terms = F.zip_with(counts, F.array(*map(F.lit, reference)), part)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def assess(docs: DataFrame, *kept: str) -> DataFrame:
    """Counts and verdict for every document: one row each, with the columns named in ``kept``.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, character_distance, word_distance. The distances are to
    the nearest language, and null for a text under LEAST_WORDS_TO_COMPARE
    words or if no document names a known language; such a text is judged by
    the counts alone. The references are all in Latin script: a text of which
    more than half is other letters has no word_distance, and is only compared
    in how it mixes letters, digits, points and symbols. A null text counts as empty and fails. ``docs`` needs
    text and lang; columns not in ``kept`` are ignored, and rows that repeat
    are judged each on its own. What is measured is written once to the
    session's shared folder, since the references need all documents first.
    """
    measured = write_table(measure(docs, *kept), new_run_dir(docs.sparkSession, "quality"))
    references = language_references(measured)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    nearest = F.lit(None).cast("struct<word_distance:double,character_distance:double>")
    if references:
        merged = F.array(*_letters_together([F.col("characters")[i] for i in range(len(OTHER_CLASSES) + 2)]))

        def distances(word: Column, character: Column) -> Column:
            return F.struct(word.alias("word_distance"), character.alias("character_distance"))

        own = [distances(_distance("common", "n_words", w), _distance("characters", "word_chars", c)) for c, w in references]
        other = [distances(F.lit(None).cast("double"), _distance(merged, "word_chars", _letters_together(c))) for c, _ in references]
        foreign = 2 * F.col("characters")[1] > F.col("word_chars")
        compared = F.when(foreign, F.array_min(F.array(*other))).otherwise(F.array_min(F.array(*own)))
        nearest = F.when(F.col("n_words") >= LEAST_WORDS_TO_COMPARE, compared)
    # inline() of one struct makes plain columns of the distances, so that each is worked out once.
    judged = measured.select("*", failed.alias("base_failed"), F.inline(F.array(nearest)))
    strange = (F.col("word_distance") > MOST_WORD_DISTANCE) | (F.col("character_distance") > MOST_CHARACTER_DISTANCE)
    return judged.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"), "character_distance", "word_distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that pass, columns unchanged."""
    document = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "text", "lang")
    return assess(document, "document").where("kept").select("document.*")

"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target number of words, and its longer documents, which
hold more context, are taken more often than its short ones. Each document thus
has an expected number of copies: the whole part is allocated for certain, the
rest is an inclusion probability. Documents are ranked by the odds of a random
number divided by their inclusion odds, and the lowest ranks are taken until
the source's target is filled.

Ranks are counted in fine steps per source, so finding where to stop needs no
sort of a source's documents, however large the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_COPIES = 2
# A document of twice the length is expected this many times as often.
FAVOUR_LONGER = 1.2
RANK_STEPS = 1 << 16
_SEED = 20_011


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def _rank(chance: Column) -> Column:
    """Pareto rank from 0 to RANK_STEPS - 1; documents chosen with the odds of ``chance`` rank in the lower half."""
    random = (F.pmod(F.xxhash64("doc_id", "source", F.lit(_SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (random / (1 - random)) / (chance / (1 - chance))
    return F.floor(F.when(chance > 0, odds / (1 + odds)).otherwise(1.0) * (RANK_STEPS - 1)).cast("int")


def _length_class(size: Column) -> Column:
    """Binary digits of a size: documents of one class are less than twice as long as each other."""
    return F.length(F.bin(size))


def _filled(rows: DataFrame, total: Column, most: float, group: list[str], tie: str) -> DataFrame:
    """``rows`` with what each is ``given`` of its group's ``total`` by ``weight``, at most ``most`` times its ``words``.

    What is above a row's limit goes to the others by weight. With the rows in
    the order in which they reach their limit, that is one pass.
    """
    limit = F.col("words") * float(most)
    everything = Window.partitionBy(*group)
    order = everything.orderBy(F.try_divide(limit, "weight"), F.col(tie).asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.try_divide(total - F.coalesce(F.sum(limit).over(before), F.lit(0.0)), F.sum("weight").over(after))
    levels = rows.withColumn("limit", limit).withColumn("level", level)
    # The first row that stays below its limit has the level that all others below theirs share.
    below = F.when(F.col("weight") * F.col("level") < F.col("limit"), F.struct(F.try_divide("limit", "weight"), "level"))
    shared = F.min(below).over(everything)["level"]
    return levels.withColumn("given", F.least("limit", F.coalesce(F.col("weight") * shared, "limit"))).drop("limit", "level", "weight")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Source, source_size and target from rows of (source, size).

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words by weight, but none gets more than ``most``
    times its size; what is above goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("words"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    total = F.sum("words").over(Window.partitionBy()) * share
    targets = _filled(per_source.withColumn("weight", weight), total, most, [], "source")
    return targets.select("source", F.col("words").alias("source_size"), F.col("given").alias("target"))


def mixing_plan(sizes: DataFrame, favour_longer: float = FAVOUR_LONGER, most: float = MOST_COPIES, **targets) -> DataFrame:
    """Per source and class of length: source_size, target, certain copies, the chance of one more, and the last rank that gets it.

    ``sizes`` has doc_id, source and size; it is read several times, so store
    it first. Within a source, a document's expected copies grow by
    ``favour_longer`` with each doubling of its length, up to ``most``.
    """
    per_class = sizes.groupBy("source", _length_class(F.col("size")).alias("length_class")).agg(F.sum("size").alias("words"))
    target = source_targets(sizes, most=most, **targets).withColumnRenamed("source", "of")
    classes = per_class.join(target, per_class["source"].eqNullSafe(F.col("of"))).drop("of")
    classes = classes.withColumn("weight", F.col("words") * F.pow(F.lit(float(favour_longer)), "length_class"))
    # Rounded, so that a whole number of copies is not missed by a hair.
    copies = F.round(F.coalesce(F.try_divide("given", "words"), F.lit(0.0)), 9)
    plan = _filled(classes, F.col("target"), most, ["source"], "length_class").withColumn("copies", copies).select(
        "source", "length_class", "words", "source_size", "target", F.floor("copies").alias("certain"), (F.col("copies") - F.floor("copies")).alias("chance")
    )
    left = F.col("target") - F.sum(F.col("certain") * F.col("words")).over(Window.partitionBy("source"))
    plan = plan.withColumn("left", left).drop("words")
    drawn = _with_plan(sizes, plan).where("plan.chance > 0")
    ranked = drawn.groupBy("plan.source", _rank(F.col("plan.chance")).alias("rank")).agg(F.sum("size").alias("words"), F.first("plan.left").alias("left"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
    # A step is taken if that brings the source nearer to its target.
    taken = ranked.withColumn("taken", upto - F.col("words") / 2 < F.col("left"))
    last = taken.groupBy(F.col("source").alias("of")).agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("last"))
    return plan.drop("left").join(last, plan["source"].eqNullSafe(F.col("of")), "left").drop("of").withColumn("last", F.coalesce("last", F.lit(-1)))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows (with source and size) with the plan of their source and length in one struct column; null is a source like any other."""
    packed = plan.select(F.struct("*").alias("plan"))
    same_source = rows["source"].eqNullSafe(F.col("plan.source"))
    return rows.join(packed, same_source & (_length_class(rows["size"]) == F.col("plan.length_class")))


def _copies() -> Column:
    more = (F.col("plan.chance") > 0) & (_rank(F.col("plan.chance")) <= F.col("plan.last"))
    return F.col("plan.certain") + F.when(more, 1).otherwise(0)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document; a null text has none."""
    return docs.select("doc_id", "source", _size().alias("size"))


def mixed_words(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, and the words the mix takes of it, repeats counted."""
    return _with_plan(sizes, plan).select(
        "doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * _copies()).alias("taken")
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` as the mix holds them: each document as many times as it is taken, columns unchanged.

    Rows that repeat a doc_id, source and length are taken alike; documents
    without any words are not taken.
    """
    columns = docs.columns
    held = docs.select("doc_id", "source", _size().alias("size"), F.struct(*[docs[c] for c in columns]).alias("document"))
    repeated = _with_plan(held, plan).select("document", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))))
    return repeated.select("document.*")

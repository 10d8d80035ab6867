"""Telling automated clients from people by what they say and what they do.

One address can stand for a whole office, so a visitor is an address with an
agent. Most programs name themselves in their agent. Others leave it out or
pose as a browser; how they behave is compared with the visitors whose agent
says what they are (a naive Bayes classifier over a few coarse traits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import logformat as lf

# Words by which programs name themselves, and platforms that browsers and apps name.
PROGRAM_AGENT = r"(?i)bot\b|crawl|spider|probe|monitor|preview|fetch|scan|curl|wget|python|java/|client/|\+https?:"
PERSON_AGENT = r"(?i)\((windows|macintosh|x11|android|ios|iphone|ipad|linux)"
ASSET = r"(?i)\.(css|js|png|jpe?g|gif|webp|svg|ico|woff2?)$"
# One in so many addresses is kept out of learning, to measure the classifier.
HELD_OUT = 5
# So likely the behaviour must make a program before an agent that names a person's platform is disbelieved.
CERTAIN = 0.99


def _declared() -> Column:
    """Whether the agent names a program (true) or a person's platform (false); null if it says neither."""
    return F.when(F.col("agent").rlike(PROGRAM_AGENT), True).when(F.col("agent").rlike(PERSON_AGENT), False)


def client_visitors(requests: DataFrame) -> DataFrame:
    """One row per client and agent, with counts that tell how it behaves.

    ``requests`` are parsed requests with ``agent`` and ``page`` (the referring page).
    """
    path = lf.path_of("resource")
    count = lambda cond: F.count_if(cond).cast("long")
    return requests.groupBy(lf.client_key("ip").alias("client"), "agent").agg(
        F.count("*").alias("n_requests"), count(F.col("page").rlike(r"[^\s-]")).alias("n_referred"), count(path.rlike(ASSET)).alias("n_assets"),
        count(path == "/robots.txt").alias("n_robots"), count(lf.is_error("status")).alias("n_errors"), count(~F.col("method").isin("GET", "POST")).alias("n_unusual"),
        F.count_distinct(lf.utc_hour(lf.event_time("time_text"))).alias("n_hours"),
    )


def _traits() -> dict[str, Column]:
    """Coarse traits of a visitor, each a small whole number."""
    quarters = lambda n: F.floor(F.col(n) * 4 / F.col("n_requests"))
    doublings = lambda x: F.least(F.floor(F.log2(x)), F.lit(12))
    return {
        "referred": quarters("n_referred"), "assets": quarters("n_assets"), "errors": quarters("n_errors"), "unusual": quarters("n_unusual"),
        "robots": F.least("n_robots", F.lit(1)), "size": doublings(F.col("n_requests")), "pace": doublings(F.col("n_requests") / F.greatest("n_hours", F.lit(1))),
    }


def _learned_odds(known: DataFrame) -> Column:
    """What each trait's value adds to the log odds of a program, as a map with some hundred entries at most."""
    values = known.select("declared", F.explode("traits").alias("trait", "value")).groupBy("trait", "value").agg(
        F.count_if("declared").alias("programs"), F.count_if(~F.col("declared")).alias("people")
    )
    trait = Window.partitionBy("trait")
    chance = lambda n: (F.col(n) + 1) / (F.sum(n).over(trait) + F.count("*").over(trait))
    odds = values.select("trait", "value", F.ln(chance("programs") / chance("people")).alias("odds"))
    return odds.select(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "trait", "value"), "odds")))).scalar()


def log_automated_clients(visitors: DataFrame) -> DataFrame:
    """``client, agent, n_requests, declared, behaviour, automated, error_pct`` for each of ``visitors``.

    declared tells what the agent says: a program (true), a person (false) or
    nothing. behaviour is the chance of a program by behaviour alone, if both
    are equally frequent. automated is the verdict: the agent's word, unless it
    names a person and the behaviour gives that less than one chance in a
    hundred; without a word, the behaviour. error_pct is how often behaviour
    alone was wrong about visitors whose addresses it was not learned from, so
    that a reader knows what it is worth; null if there are none.
    """
    traits = F.create_map(*[part for name, trait in _traits().items() for part in (F.lit(name), trait.cast("int"))])
    described = visitors.select("client", "agent", "n_requests", _declared().alias("declared"), traits.alias("traits"))
    held_out = F.crc32("client") % HELD_OUT == 0
    odds = _learned_odds(described.where(F.col("declared").isNotNull() & ~held_out))
    known = lambda name: F.try_element_at(odds, F.concat_ws(":", F.lit(name), F.col("traits")[name]))
    total = sum(F.coalesce(known(name), F.lit(0.0)) for name in _traits())
    judged = described.withColumn("behaviour", 1 / (1 + F.exp(-total)))
    wrong = judged.where(held_out).select(F.avg(((F.col("behaviour") > 0.5) != F.col("declared")).cast("double")) * 100).scalar()
    alone = F.when(F.col("declared"), True).when(~F.col("declared"), F.col("behaviour") > CERTAIN).otherwise(F.col("behaviour") > 0.5)
    return judged.select("client", "agent", "n_requests", "declared", "behaviour", alone.alias("automated"), wrong.alias("error_pct"))

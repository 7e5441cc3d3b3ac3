"""Reports for the people who look after the wikis.

Weekly activity, titles that spread over many wikis at once, likely duplicate
pages, and pages that most other wikis have.  One title or one wiki may hold a
large share of all rows, so every sort is cut by day or by a block of ranks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pagepulse.session import stored

WEEK_DAYS = 7
DAY_MICROS = 24 * 3600 * 1_000_000
MIN_BURST_DOMAINS = 5
SUGGESTIONS = 50
RANK_BLOCK = 1 << 16


def _weekly_changes(active: DataFrame, key: str, last_day: object) -> DataFrame:
    """How many more (or fewer) keys a domain's week holds on a day than on the day before: domain, day, change.

    A key counts from each day it is active until its week ends or it is active again.
    """
    following = F.lead("day").over(Window.partitionBy("domain", key).orderBy("day"))
    steps = F.explode(F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"))))
    return (
        active.withColumn("until", F.least(following, F.date_add("day", WEEK_DAYS)))
        .select("domain", steps.alias("step"))
        .filter(F.col("step.day") <= F.lit(last_day))
        .groupBy("domain", F.col("step.day").alias("day"))
        .agg(F.sum("step.change").alias("change"))
    )


def weekly_active_creators(events: DataFrame) -> DataFrame:
    """Per day and domain: distinct accounts and urls of that UTC day and the six before it.

    Days run to the latest one of the history; a domain has a row while its
    week holds an event.  User id 0 is no account.
    """
    days = events.select("domain", "url", "user_id", F.to_date("date").alias("day"))
    last_day = days.agg(F.max("day")).first()[0]
    accounts = _weekly_changes(days.filter("user_id <> 0").select("domain", "user_id", "day").distinct(), "user_id", last_day)
    urls = _weekly_changes(days.select("domain", "url", "day").distinct(), "url", last_day)
    changes = (
        accounts.select("domain", "day", F.col("change").alias("creators"), F.lit(0).alias("urls"))
        .unionByName(urls.select("domain", "day", F.lit(0).alias("creators"), F.col("change").alias("urls")))
        .groupBy("domain", "day")
        .agg(F.sum("creators").alias("creators"), F.sum("urls").alias("urls"))
    )
    by_day = Window.partitionBy("domain").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day))
    return (
        changes.select("domain", "day", until.alias("until"), F.sum("creators").over(so_far).alias("creators"), F.sum("urls").over(so_far).alias("urls"))
        .filter("urls > 0")
        .select(F.explode(F.sequence("day", "until")).alias("day"), "domain", "creators", "urls")
    )


def cross_wiki_bursts(events: DataFrame, min_domains: int = MIN_BURST_DOMAINS) -> DataFrame:
    """Titles created on at least ``min_domains`` domains within 24 hours.

    Returns for each title the 24 hours with the most domains, the earliest on
    ties: burst_start, domains and creators (distinct pairs of id and name).
    A span that starts on some day ends on the next, so each sort holds a
    title's rows of two days.
    """
    rows = events.filter("page_title IS NOT NULL").select(
        "page_title", "domain", "user_id", "user_text", F.unix_micros("date").alias("at")
    )
    spread = (
        rows.select("page_title", "domain").distinct().groupBy("page_title").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_domains)
    )
    rows = rows.join(spread, "page_title", "left_semi")
    day = F.floor(F.col("at") / DAY_MICROS)
    seen = rows.select("page_title", "domain", "at").distinct().select("*", F.explode(F.array(day - 1, day)).alias("day"))
    group = ["page_title", "day"]
    before = F.lag("at").over(Window.partitionBy(*group, "domain").orderBy("at"))
    # A span holds the domain if it starts after the domain's row before and less than 24 hours ahead of this one.
    seen = seen.withColumn("first", F.greatest(before, F.col("at") - DAY_MICROS) + 1)

    def mark(at: Column, change: int, start: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), start.alias("start"))

    marks = F.array(
        mark(F.col("first"), 1, F.lit(False)), mark(F.col("at") + 1, -1, F.lit(False)), mark(F.col("at"), 0, day == F.col("day"))
    )
    steps = seen.select(*group, F.explode(marks).alias("mark")).groupBy(*group, "mark.at").agg(
        F.sum("mark.change").alias("change"), F.max("mark.start").alias("start")
    )
    held = F.sum("change").over(Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    bursts = (
        steps.withColumn("domains", held)
        .filter(F.col("start") & (F.col("domains") >= min_domains))
        .groupBy("page_title")
        .agg(F.max(F.struct("domains", (-F.col("at")).alias("ahead"))).alias("best"))
        .select("page_title", (-F.col("best.ahead")).alias("start"), "best.domains")
    )
    return (
        rows.join(bursts, "page_title")
        .filter((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + DAY_MICROS))
        .select("page_title", "start", "domains", "user_id", "user_text")
        .distinct()
        .groupBy("page_title", F.timestamp_micros("start").alias("burst_start"), "domains")
        .agg(F.count(F.lit(1)).alias("creators"))
    )


@F.pandas_udf(T.StringType())
def caseless(text: pd.Series) -> pd.Series:
    """Equal for texts that are a canonical caseless match in Unicode."""
    return text.map(lambda t: unicodedata.normalize("NFD", unicodedata.normalize("NFD", t).casefold()), na_action="ignore")


def title_collisions(events: DataFrame) -> DataFrame:
    """Titles of one domain that differ only in case, Unicode form, spaces or underscores.

    One row per title of a group of two or more, with the group's first title,
    its number of titles, and the date when this very title was first created.
    """
    titles = events.filter("page_title IS NOT NULL").groupBy("domain", "page_title").agg(F.min("date").alias("first_date"))
    alike = Window.partitionBy("domain", "folded")
    return (
        titles.withColumn("folded", caseless(F.translate("page_title", "_ ", "")))
        .withColumn("group_title", F.min("page_title").over(alike))
        .withColumn("titles", F.count(F.lit(1)).over(alike))
        .filter("titles > 1")
        .select("domain", "page_title", "group_title", "titles", "first_date")
    )


def ranked_titles(titles: DataFrame) -> DataFrame:
    """Distinct titles by how many domains have them, most first, ties by title: place (from 1), page_title, domains."""
    order = [F.desc("domains"), F.asc("page_title")]
    counted = titles.groupBy("page_title").agg(F.count(F.lit(1)).alias("domains"))
    numbered = stored(
        counted.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("page_title", "domains", F.monotonically_increasing_id().alias("id")),
        "titles",
    )
    # The upper bits of such an id number the partition, the lower 33 the row in it.
    part = F.shiftright("id", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1) + 1
    return numbered.withColumn("part", part).join(starts, "part").select(place.alias("place"), "page_title", "domains")


def missing_page_suggestions(events: DataFrame, k: int = SUGGESTIONS, block: int = RANK_BLOCK) -> DataFrame:
    """Per domain the ``k`` titles that most other domains have and it lacks.

    Titles get their place in one common ranking.  What a domain lacks are the
    gaps between the places of its own titles, so only ``k`` rows a domain are
    made, never all pairs.  Places are read in blocks of ``block`` (at least
    ``k``), and only as far as a domain still needs titles.
    """
    block = max(block, k)
    titles = stored(events.filter("page_title IS NOT NULL").select("domain", "page_title").distinct(), "domain-titles")
    ranked = stored(ranked_titles(titles), "ranked-titles")
    total = ranked.count()
    held = titles.join(ranked, "page_title").select("domain", "place", F.floor((F.col("place") - 1) / block).alias("block"))
    so_far = Window.partitionBy("domain").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    # Each block that follows one with titles of the domain, and how many titles it lacks before that block.
    after = held.groupBy("domain", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "domain", (F.col("block") + 1).alias("block"), ((F.col("block") + 1) * block - F.sum("n").over(so_far)).alias("lacks")
    )
    first = events.select("domain", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("lacks")).distinct()
    needed = first.unionByName(after.filter((F.col("lacks") < k) & (F.col("block") * block < total)))
    places = needed.withColumn("place", F.col("block") * block).unionByName(
        held.join(needed, ["domain", "block"]).select("domain", "block", "lacks", "place")
    )
    in_block = Window.partitionBy("domain", "block").orderBy("place")
    end = F.least((F.col("block") + 1) * block, F.lit(total))
    gaps = places.select(
        "domain",
        "place",
        (F.coalesce(F.lead("place").over(in_block), end + 1) - F.col("place") - 1).alias("size"),
        (F.col("lacks") + F.col("place") - F.col("block") * block - F.row_number().over(in_block) + 1).alias("lacks"),
    ).filter((F.col("size") > 0) & (F.col("lacks") < k))
    wanted = gaps.select(
        "domain", "place", "lacks", F.explode(F.sequence(F.lit(1).cast("long"), F.least("size", k - F.col("lacks")))).alias("i")
    ).select("domain", (F.col("lacks") + F.col("i")).cast("int").alias("rank"), (F.col("place") + F.col("i")).alias("place"))
    return wanted.join(ranked, "place").select("domain", "rank", "page_title", "domains")

"""Bringing a damaged warehouse back under its declared rules.

A database would have refused the rows that break them; files take anything.  Every fact is
judged row by row and named with all rules it breaks, so that what is set aside can be mended at
its source.  No value is ever changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.audits import LAUNCH_DATE, Star, orphan_values
from tillroll.operators.merge import insert_missing_dates, upsert
from tillroll.operators.modelling import calendar
from tillroll.schemas import CHECKS, DATE_TABLE, FOREIGN_KEYS, NOT_NULL, SALES_TABLE, STAR_TABLES
from tillroll.session import stored

#: What a sound fact breaks if another one with its key was kept instead.
REPEATED = f"unique:{SALES_TABLE.key}"


def with_broken_rules(star: Star, as_of: dt.date, launch: dt.date = LAUNCH_DATE) -> DataFrame:
    """The facts with ``broken_rules``, the names of all declared rules a row breaks.

    ``not_null:<column>`` and ``check:<rule>`` are named as the audits name them; ``date_range``
    covers sale dates before ``launch`` or after ``as_of``, and ``orphan_<column>`` foreign keys
    without a row in their table.  A missing day is no fault of the fact: the calendar is completed.
    """
    table = SALES_TABLE.name
    broken = {f"not_null:{c}": F.col(c).isNull() for c in NOT_NULL[table]}
    broken |= {f"check:{name}": ~F.expr(rule) for name, rule in CHECKS[table]}
    broken["date_range"] = ~F.col("sale_date").between(F.lit(launch), F.lit(as_of))
    # Only the key values that lead nowhere meet the facts, so facts with good keys aren't moved about.
    lost = stored(orphan_values(star).where("value is not null").select("rule", "value"), "orphan-values")
    facts = star.sales
    for column, dimension in FOREIGN_KEYS:
        if dimension is not DATE_TABLE:
            rule = f"orphan_{column}"
            gone = lost.where(F.col("rule") == rule).select(F.col("value").alias(column), F.lit(True).alias(rule))
            facts = facts.join(gone, column, "left")
            broken[rule] = F.col(rule)
    names = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
    return facts.select(*SALES_TABLE.columns, names.alias("broken_rules"))


@dataclass
class Repair:
    """A warehouse under its rules, and the facts that could not stay."""

    star: Star
    set_aside: DataFrame  # distinct fact rows, the rules they break, and how often each was stored


def repair(star: Star, as_of: dt.date, launch: dt.date = LAUNCH_DATE) -> Repair:
    """Keep one sound fact per key and set all others aside.

    Of several sound facts with one key the smallest row stays, as in a merge.  Days with sales
    that the calendar lacks are added.  Dimension rows without a key, or repeating one, go too.
    Repairing a repaired warehouse changes nothing.
    """
    columns = SALES_TABLE.columns
    judged = with_broken_rules(star, as_of, launch).groupBy(*columns, "broken_rules")
    judged = stored(judged.agg(F.count("*").alias("stored_rows")), "judged-facts")
    sound = judged.where(F.size("broken_rules") == 0)
    kept = upsert(sound, sound.limit(0), SALES_TABLE)

    # Whole rows are compared, all of them distinct here, so a key that many rows share is spread out.
    others = sound.join(kept.withColumn("_kept", F.lit(1)), columns, "left")
    others = others.withColumn("stored_rows", F.col("stored_rows") - F.coalesce("_kept", F.lit(0)))
    others = others.where("stored_rows > 0").withColumn("broken_rules", F.array(F.lit(REPEATED)))
    set_aside = judged.where(F.size("broken_rules") > 0).unionByName(others.drop("_kept"))

    frames = star.by_name()
    whole = [
        upsert(frames[t.name].where(F.col(t.key).isNotNull()), frames[t.name].limit(0), t)
        for t in STAR_TABLES
        if t not in (DATE_TABLE, SALES_TABLE)
    ]
    days = calendar(kept.select(F.col("sale_date").alias("date_actual")).distinct())
    dates = insert_missing_dates(star.dates.where(F.col(DATE_TABLE.key).isNotNull()), days)
    return Repair(Star(*whole, dates, kept), set_aside)

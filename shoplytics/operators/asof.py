"""What had happened before: the last of a key's facts at each event, and how many there were.

Pairing every event with every earlier fact grows with the square of a busy key.  Here
events and facts of a key are laid in one order of time and read once.  So that a very
busy key does not end in one task, that order covers a day at a time; what earlier days
leave behind is one row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.timecols import MS_PER_DAY, period_number


def with_earlier_facts(events: DataFrame, facts: DataFrame, keys: list[str], period_ms: int = MS_PER_DAY) -> DataFrame:
    """``events`` with ``last_fact``, null if there is none, and ``facts_before``, their number.

    Both inputs have the ``keys`` and ``at``, a time in milliseconds; a fact counts from its own time
    on.  ``last_fact`` is a struct of the fact's ``at`` and other columns; of facts at one time, the one
    with the largest values is the last.  Events with a null key or time have no facts.
    """
    payload = [c for c in facts.columns if c not in keys and c != "at"]
    given = [c for c in events.columns if c not in keys and c != "at"]
    fact = F.struct("at", *payload)
    period = period_number(F.col("at"), period_ms).alias("_period")
    happened = facts.select(*keys, "at", period, fact.alias("_fact"))
    asked = events.select(*keys, "at", period, F.struct(F.lit(True).alias("_"), *given).alias("_event"))

    known = happened.dropna(subset=[*keys, "at"])
    daily = known.groupBy(*keys, "_period").agg(F.max("_fact").alias("_last"), F.count(F.lit(1)).alias("_count"))
    days = daily.unionByName(asked.select(*keys, "_period").distinct(), allowMissingColumns=True)
    days = days.groupBy(*keys, "_period").agg(F.max("_last").alias("_last"), F.max("_count").alias("_count"))
    earlier_days = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        *keys, "_period", F.last("_last", ignorenulls=True).over(earlier_days).alias("_before"),
        F.sum("_count").over(earlier_days).alias("_count_before"),
    )

    # At one time facts come first, in the order of their values.
    same_day = Window.partitionBy(*keys, "_period").orderBy("at", F.col("_event").isNotNull(), "_fact")
    same_day = same_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = known.unionByName(asked, allowMissingColumns=True).select(
        *keys, "at", "_period", "_event", F.last("_fact", ignorenulls=True).over(same_day).alias("_now"),
        F.count("_fact").over(same_day).alias("_count_now"),
    )
    found = ordered.filter(F.col("_event").isNotNull()).join(carried, [*keys, "_period"], "left")
    return found.select(
        *keys, "at", *[F.col(f"_event.{c}").alias(c) for c in given],
        F.coalesce("_now", "_before").alias("last_fact"),
        (F.col("_count_now") + F.coalesce("_count_before", F.lit(0))).alias("facts_before"),
    )

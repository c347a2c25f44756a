"""Calendars: recurring events and working time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FREQUENCIES = ["daily", "weekly", "monthly", "yearly", "monthly_weekday"]


def expand_recurrence(rules: DataFrame) -> DataFrame:
    """Dated occurrences of recurring rules.

    ``rules``: ``rule_id, start, frequency, interval, weekday (1 = Monday ..
    7), nth (1..5, for monthly_weekday), count, until``.  A rule ends after
    ``count`` occurrences or at ``until`` (inclusive), whichever comes first.
    Candidates are an exploded ``sequence`` per rule, bounded by the count or
    by the span to ``until``.
    """
    n = F.greatest(F.coalesce(F.col("interval"), F.lit(1)), F.lit(1))
    span_days = F.datediff(F.col("until"), F.col("start"))
    span_months = F.floor(F.months_between(F.col("until"), F.col("start")))
    by_until = (
        F.when(F.col("frequency") == "daily", F.floor(span_days / n))
        .when(F.col("frequency") == "weekly", F.floor(span_days / (n * 7)))
        .when(F.col("frequency") == "yearly", F.floor(span_months / (n * 12)))
        .otherwise(F.floor(span_months / n) + 1)
    )
    limit = F.least(F.coalesce(F.col("count") - 1, by_until), F.coalesce(by_until, F.col("count") - 1))
    # a month may lack its nth weekday: a fifth one comes at least once in 28 steps, the others always, but the first month's may be over
    spare = F.when(F.col("nth") == 5, F.lit(28)).otherwise(F.lit(1))
    tries = F.when(F.col("frequency") == "monthly_weekday", F.coalesce(F.col("count") * spare, by_until)).otherwise(limit)
    limit = F.when(limit >= 0, F.least(tries, F.coalesce(by_until, tries))).otherwise(limit)
    ex = rules.filter(limit >= 0).select("*", F.explode(F.sequence(F.lit(0), limit.cast("int"))).alias("k"))
    k = F.col("k")
    month_start = F.add_months(F.trunc("start", "month"), (k * n).cast("int"))
    first_wd = F.date_add(month_start, ((F.col("weekday") - (F.dayofweek(month_start) + 5) % 7 - 1 + 7) % 7).cast("int"))
    nth_wd = F.date_add(first_wd, ((F.col("nth") - 1) * 7).cast("int"))
    date = (
        F.when(F.col("frequency") == "daily", F.date_add("start", (k * n).cast("int")))
        .when(F.col("frequency") == "weekly", F.date_add("start", (k * n * 7).cast("int")))
        .when(F.col("frequency") == "monthly", F.add_months("start", (k * n).cast("int")))
        .when(F.col("frequency") == "yearly", F.add_months("start", (k * n * 12).cast("int")))
        .when(F.col("frequency") == "monthly_weekday", F.when(F.month(nth_wd) == F.month(month_start), nth_wd))
    )
    occ = ex.select("rule_id", k.alias("k"), date.alias("date"), "start", "until", "count")
    occ = occ.filter(F.col("date").isNotNull() & (F.col("date") >= F.col("start")) & (F.col("until").isNull() | (F.col("date") <= F.col("until"))))
    numbered = occ.withColumn("occurrence", F.row_number().over(Window.partitionBy("rule_id").orderBy("k")))
    return numbered.filter(F.col("count").isNull() | (F.col("occurrence") <= F.col("count"))).select("rule_id", "occurrence", "date")


# Default weekly planning: hours in the morning and the afternoon, Monday (1) to Sunday (7).
FULL_WEEK = {1: (4.0, 4.0), 2: (4.0, 4.0), 3: (4.0, 4.0), 4: (4.0, 4.0), 5: (4.0, 4.0), 6: (0.0, 0.0), 7: (0.0, 0.0)}


def working_time(ranges: DataFrame, plannings: Mapping[str, Mapping[int, tuple[float, float]]], holidays: Sequence[str]) -> DataFrame:
    """Working days and hours of each range under its weekly planning, public holidays excluded.

    ``ranges``: ``employee_id, planning, start, end``.  A planned morning or
    afternoon counts half a day; hours come from the planning.  Each distinct
    (planning, start, end) calendar is expanded once and the small per-range
    totals are joined back, so the work does not repeat per employee.
    """
    rows = [(p, wd, m, a) for p, week in plannings.items() for wd, (m, a) in week.items()]
    plan = ranges.sparkSession.createDataFrame(rows, "planning string, weekday int, morning double, afternoon double")
    hol = ranges.sparkSession.createDataFrame([(h,) for h in holidays], "h string").select(F.col("h").cast("date").alias("day"))
    spans = ranges.select("planning", "start", "end").distinct()
    days = spans.select("*", F.explode(F.sequence("start", "end")).alias("day")).withColumn("weekday", (F.dayofweek("day") + 5) % 7 + 1)
    days = days.join(F.broadcast(hol), "day", "left_anti").join(F.broadcast(plan), ["planning", "weekday"])
    halves = F.when(F.col("morning") > 0, 1).otherwise(0) + F.when(F.col("afternoon") > 0, 1).otherwise(0)
    totals = days.groupBy("planning", "start", "end").agg(
        (F.sum(halves) / 2).alias("working_days"), F.sum(F.col("morning") + F.col("afternoon")).alias("hours")
    )
    return ranges.join(totals, ["planning", "start", "end"], "left").select(
        "employee_id", "planning", "start", "end",
        F.coalesce("working_days", F.lit(0.0)).alias("working_days"), F.coalesce("hours", F.lit(0.0)).alias("hours"),
    )

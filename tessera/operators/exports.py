"""Hand-over of journal entries to another system: each entry leaves once, in the run that first finds it complete."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.published import current, is_published, mark_of, publish


def complete_moves(lines: DataFrame, runs: Sequence[dt.date]) -> DataFrame:
    """``lines`` with ``export_date``, the first day of ``runs`` by which all lines of their move are dated and entered.

    Each line_id of a move counts once.  Moves that are complete only after
    the last run, or that lack a date, are left out.
    """
    ready = F.greatest("date", F.to_date("created_at"))
    known = F.col("date").isNotNull() & F.col("created_at").isNotNull()
    move = Window.partitionBy("move_id")
    once = lines.repartition("move_id").dropDuplicates(["move_id", "line_id"])  # the window uses the same partitions
    dated = once.withColumn("_ready", F.when(F.min(known).over(move), F.max(ready).over(move)))
    days = F.array(*[F.lit(d) for d in sorted(runs)])
    return dated.withColumn("export_date", F.array_min(F.filter(days, lambda d: d >= F.col("_ready")))).drop("_ready").filter("export_date is not null")


def export_new_moves(lines: DataFrame, name: str, runs: Sequence[dt.date]) -> DataFrame:
    """Carry out the export runs of the days ``runs`` that are still due; returns all lines exported so far as ``name``.

    Moves that an earlier run took are skipped, however their lines have
    changed since.  The exports and the day of the last run are published
    together, so a run either counts with all its lines or not at all, and a
    day that has had its run is never exported anew.  Several days that are due
    take one pass over the lines.
    """
    spark = lines.sparkSession
    last = mark_of(spark, name)
    due = [d for d in runs if last is None or d.isoformat() > last]
    if not due:
        return current(spark, name)
    new = complete_moves(lines, due)
    if is_published(spark, name):
        new = new.join(current(spark, name).select("move_id").distinct(), "move_id", "left_anti").select(new.columns)
    return publish(new.repartition("export_date", F.pmod("move_id", F.lit(16))), name, mark=max(due).isoformat(), add=True, partition_by=["export_date"])


def exported_on(lines: DataFrame, day: dt.date) -> DataFrame:
    """One run's export out of those that ``export_new_moves`` returns; only that day's files are read."""
    return lines.filter(F.col("export_date") == F.lit(day))

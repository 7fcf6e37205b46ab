"""Word-count totals and reports maintained by merging one daily load of the feed at a time.

A daily load is the feed rows whose ``received_at`` falls on one UTC date. A
merge stores the load's own word counts as changes to the totals, so it writes
in proportion to the load, not to the table (see
:class:`textstats.streaming.tables.KeptTable`). A log of merged dates, written
last, makes a load count: what a stopped run left behind is not read and is
written again, and a repeated merge of the same load does nothing. Loads are
found and read by ranges of ``received_at``, so Parquet row groups of merged
days are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.functions.text import utc_day
from textstats.operators.median import histogram
from textstats.operators.numbering import number_rows
from textstats.operators.words import unique_words, word_count
from textstats.plans import reports
from textstats.streaming import tables

DAY = dt.timedelta(days=1)


def _range_start(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)


def load_days(feed: DataFrame, merged: set[dt.date], time_col: str = "received_at") -> list[dt.date]:
    """UTC dates of the loads in ``feed`` that are not in ``merged``, ascending (one small row per date)."""
    for first in sorted(d for d in merged if d - DAY not in merged):
        end = first
        while end in merged:
            end += DAY
        feed = feed.where((F.col(time_col) < F.lit(_range_start(first))) | (F.col(time_col) >= F.lit(_range_start(end))))
    return sorted(r["day"] for r in feed.where(F.col(time_col).isNotNull()).select(utc_day(time_col).alias("day")).distinct().collect())


def daily_load(feed: DataFrame, day: dt.date, time_col: str = "received_at") -> DataFrame:
    """Rows of ``feed`` received on UTC date ``day`` (a pushed-down timestamp range)."""
    return feed.where((F.col(time_col) >= F.lit(_range_start(day))) & (F.col(time_col) < F.lit(_range_start(day + DAY))))


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.max("version").alias("version")
    )


class DailyTotals:
    """Word totals under ``root``, and which loads they hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.totals = tables.KeptTable(spark, f"{root}/totals", "word string, cnt bigint, first_day date, last_day date", _merge_totals)
        self.log = tables.KeptTable(spark, f"{root}/log", "day date", tables.newest(["day"]))
        self.spark = spark

    def merged_days(self) -> set[dt.date]:
        return {r["day"] for r in self.log.read().collect()}

    def read(self) -> DataFrame:
        """(word, cnt, first_day, last_day) over the loads that the log names."""
        return self.totals.read(before=len(self.merged_days()) + 1)

    def merge(self, load: DataFrame, day: dt.date, text_col: str = "text", also: Callable[[DataFrame, int], None] | None = None) -> bool:
        """Merge one load; False when ``day`` was merged before.

        ``also(load, version)`` writes what else belongs to the load. It runs
        after the totals and before the log entry that makes all of it count.
        """
        merged = self.merged_days()
        if day in merged:
            return False
        version = len(merged) + 1
        # A day lies in few files: read them once and deal the rows out, so that all tasks share the work on them.
        load = load.repartition(max(self.spark.sparkContext.defaultParallelism, load.rdd.getNumPartitions())).persist()
        try:
            self.totals.write(word_count(load.select(text_col), text_col).select("word", "cnt", F.lit(day).alias("first_day"), F.lit(day).alias("last_day")), version)
            if also is not None:
                also(load, version)
        finally:
            load.unpersist()
        self.log.write(self.spark.createDataFrame([(day,)], "day date"), version)
        return True


def merge_daily_loads(spark: SparkSession, feed: DataFrame, root: str, time_col: str = "received_at") -> DataFrame:
    """Merge every daily load of ``feed`` in date order; return the totals."""
    daily = DailyTotals(spark, root)
    for day in load_days(feed, daily.merged_days(), time_col):
        daily.merge(daily_load(feed, day, time_col), day)
    return daily.read()


def update_daily_reports(spark: SparkSession, feed: DataFrame, root: str, time_col: str = "received_at", id_col: str = "line_no") -> DataFrame:
    """Merge every daily load of ``feed`` in date order and keep both text reports up to date.

    Each load replaces the word-count report, written from the totals, and adds
    its running medians after the lines that are there. The medians start from a
    histogram of all earlier values, whose sum is also the number of lines so far,
    so no earlier load is read again. Everything a load writes counts once its log
    entry is there; a run that stopped before is done anew.

    Returns the reports as (report, pos, line). As text they are in
    ``root/words`` and, one folder per load, in ``root/median``.
    """
    daily = DailyTotals(spark, root)
    seen = tables.KeptTable(spark, f"{root}/seen", "value bigint, freq bigint", tables.summed(["value"], "freq"))

    def write(load: DataFrame, version: int) -> None:
        reports.write_word_count_report(daily.totals.read(version + 1).select("word", "cnt"), f"{root}/words")
        sizes = unique_words(load, id_col).select(id_col, "cnt")
        lines = reports.write_median_report(sizes, id_col, tables.version_path(f"{root}/median", version), initial=seen.read(version))
        tables.write_version(lines, f"{root}/median-lines", version)
        seen.write(histogram(sizes, "cnt"), version)

    for day in load_days(feed, daily.merged_days(), time_col):
        daily.merge(daily_load(feed, day, time_col), day, also=write)
    words = reports.word_count_lines(number_rows(daily.read().select("word", "cnt"), ["word"], "pos"), "pos")
    paths = [tables.version_path(f"{root}/median-lines", v + 1) for v in range(len(daily.merged_days()))]
    medians = spark.read.schema("pos bigint, line string").parquet(*paths) if paths else words.where("false")
    return words.select(F.lit("words").alias("report"), "pos", "line").unionByName(medians.select(F.lit("median").alias("report"), "pos", "line"))

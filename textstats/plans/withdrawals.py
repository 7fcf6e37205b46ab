"""Reports from which an author's posts can be taken out again.

Beside the two text reports, the word totals and the number of distinct words of
each post are kept. To withdraw an author, only this author's texts are split
into words again: their counts are subtracted from the totals, and the medians
are computed anew over the stored numbers of all other posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.operators.words import unique_words, word_count
from textstats.plans import reports
from textstats.plans.feed import TABLE_REPORTS_SQL
from textstats.plans.workspace import output_dir
from textstats.sources.tables import read_feed
from textstats.streaming import tables


class WithdrawableReports:
    """Both reports over a feed, kept under ``root``, as text in ``root/words`` and ``root/median``.

    A step (storing the feed, withdrawing an author) counts once its entry in
    the log is there. What a stopped run left behind is not read, and the next
    step writes over it, so nothing is subtracted twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.totals = tables.KeptTable(spark, f"{root}/totals", "word string, cnt bigint", tables.summed(["word"], "cnt"))
        self.log = tables.KeptTable(spark, f"{root}/log", "step bigint, user_id bigint", tables.newest(["step"]))

    def _finish(self, step: int, user_id: int | None) -> None:
        """Write both reports as of this step, then its log entry."""
        gone = self.log.read(step).where("step > 0").select("user_id")
        if step:
            gone = gone.unionByName(self.spark.createDataFrame([(user_id,)], "user_id bigint"))
        # One row per withdrawn author.
        sizes = self.spark.read.parquet(f"{self.root}/sizes").join(F.broadcast(gone), "user_id", "left_anti")
        counts = self.totals.read(step + 1).where("cnt > 0")
        written = reports.write_reports(counts, sizes, words_path=f"{self.root}/words", median_path=f"{self.root}/median", id_col="line_no")
        written.write.mode("overwrite").parquet(f"{self.root}/lines")
        self.log.write(self.spark.createDataFrame([(step, user_id)], "step bigint, user_id bigint"), step)

    def store(self, feed: DataFrame) -> None:
        """Write both reports for all rows of ``feed`` (line_no, user_id, text), unless they are there."""
        if self.log.read().isEmpty():
            unique_words(feed, "line_no", keep=["user_id"]).write.mode("overwrite").parquet(f"{self.root}/sizes")
            self.totals.write(word_count(feed), 0)
            self._finish(0, None)

    def withdraw(self, feed: DataFrame, user_id: int) -> bool:
        """Take the posts of ``user_id`` out of both reports; False if they are out already.

        ``feed`` is the stored feed; only this author's rows are read.
        """
        done = self.log.read()
        if not done.where((F.col("step") > 0) & (F.col("user_id") == user_id)).isEmpty():
            return False
        step = done.count()
        if not step:
            raise ValueError(f"no reports are stored in {self.root}")
        lost = word_count(feed.where(F.col("user_id") == user_id))
        self.totals.write(lost.select("word", (-F.col("cnt")).alias("cnt")), step)
        self._finish(step, user_id)
        return True

    def lines(self) -> DataFrame:
        """The reports as they are now: (report, pos, line)."""
        return self.spark.read.parquet(f"{self.root}/lines")


WITHDRAWN_REPORTS_SQL = TABLE_REPORTS_SQL.replace(
    "SELECT line_no, text FROM tweet_feed",
    "SELECT line_no, text FROM tweet_feed WHERE user_id <> (SELECT user_id FROM tweet_feed GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)",
)


def feed_reports_without_busiest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store both reports over the feed, then withdraw the author with most rows (ties: smallest id).

    Returns (report, pos, line), as if these rows had never been there.
    """
    feed, kept = read_feed(spark, folder), WithdrawableReports(spark, out or output_dir(spark, "withdrawable-reports"))
    kept.store(feed)
    busiest = feed.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    if busiest:
        kept.withdraw(feed, busiest["user_id"])
    return kept.lines()

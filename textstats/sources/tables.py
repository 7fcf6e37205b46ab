"""Table sources: read a tweet table and present it as numbered posts.

Any DataFrame with a text column and a unique order key is a tweet source. The
order key can be used directly as the tweet id (it only has to be unique and
ordered, gaps are harmless), or turned into dense 1-based numbers with
:func:`textstats.operators.numbering.number_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLE = "tweet_feed"
FILES_TABLE = "feed_files"
AUTHORS_TABLE = "authors"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The tweet feed table: one row per delivered tweet, ordered by ``line_no``."""
    return read_table(spark, folder, FEED_TABLE)


def posts(df: DataFrame, id_col: str, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a table to the tweet shape (id, text), keeping extra columns if asked."""
    return df.select(*keep, F.col(id_col), F.col(text_col).alias("text"))


def first_copies(feed: DataFrame, key: str = "tweet_id", order: str = "line_no") -> DataFrame:
    """Rows of ``feed`` that are the first (smallest ``order``) of their ``key``.

    ``row_number() <= 1`` per key is planned with a per-task group limit before
    the shuffle, so each task forwards one row per key it holds.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

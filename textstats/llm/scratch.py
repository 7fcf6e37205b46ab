"""Intermediate tables of one run, kept as Parquet in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textstats.plans.workspace import output_dir


class Scratch:
    """Writes tables under a folder of its own and removes those no longer read.

    A written table cuts the lineage: a lost executor re-reads files instead
    of recomputing what came before, and every reader sees the same rows.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = output_dir(spark, name)

    def save(self, df: DataFrame, step: str) -> DataFrame:
        """Write ``df`` once and return the written copy."""
        df.write.parquet(f"{self.root}/{step}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{step}")

    def drop(self, step: str) -> None:
        """Remove a table that this run saved and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{step}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

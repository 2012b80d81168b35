"""Reading and writing the stored tables.

Tables are Parquet folders or files named ``<location>/<table>.parquet``. They
are always read with their declared schema, so Catalyst prunes columns and
pushes filters into the scan, and old files missing a newer column (such as
``link`` in progress data) read that column as null.

Snapshots are never written over the path they were read from: every writer
takes a new location and returns it.

Plan tables repeat the same few texts for every owner, so their files are tens of
times smaller than their rows. Spark goes by file size when it decides to send a
whole table through its driver to every executor; ``sorted_join`` tells it not to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.schemas import TABLE_SCHEMAS

#: Tables whose files say little about the size of their rows.
COMPACT_TABLES = {"plan_owners", "plan_stages", "plan_repositories", "plan_tasks", "task_progress", "checklist_metadata", "repo_selections"}
PLAN_TABLES = ("plan_stages", "plan_repositories", "plan_tasks", "task_progress", "checklist_metadata")


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (never inferred)."""
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(location, name))
    return sorted_join(table) if name in COMPACT_TABLES else table


def sorted_join(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting both sides, however small its files are.

    It holds for the next join, through filters and groupings but not through
    unions; a side that is marked with ``broadcast`` is still sent out.
    """
    return df.hint("merge")


def write_table(df: DataFrame, location: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write a snapshot to a new location and return its path."""
    path = table_path(location, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_exists(spark: SparkSession, location: str, name: str) -> bool:
    """True if the table's path exists on the location's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(table_path(location, name))
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


@dataclass(frozen=True)
class Tables:
    """Lazy access to every table at one location."""

    spark: SparkSession
    location: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)


def open_plan_tables(spark: SparkSession, location: str) -> DataFrame:
    """Open the plan, progress and metadata tables at ``location``.

    A missing table is created there as an empty Parquet table with its declared
    schema; existing data is read as it is, with columns absent from old files
    (the progress ``link``) reading as null. Opening twice creates nothing more.
    Returns one row per table: table_name, rows (count after opening), created.
    """
    summaries = []
    for name in PLAN_TABLES:
        created = False
        if not table_exists(spark, location, name):
            spark.createDataFrame([], TABLE_SCHEMAS[name]).write.mode("errorifexists").parquet(table_path(location, name))
            created = True
        counted = read_table(spark, location, name).agg(F.count(F.lit(1)).alias("rows"))
        summaries.append(
            counted.select(F.lit(name).alias("table_name"), F.col("rows"), F.lit(created).alias("created"))
        )
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result

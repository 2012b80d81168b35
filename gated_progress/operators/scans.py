"""Prefix scans over an owner's log that stay parallel when one owner is huge.

A window partitioned by owner alone would put an owner's whole log in one
task. Here each owner's seq range is cut into contiguous chunks of roughly
``rows_per_chunk`` rows; a scan runs inside every chunk in parallel, and the
carry from earlier chunks comes from a second scan over one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: An owner's log is cut into chunks beyond this size.
ROWS_PER_CHUNK = 1_000_000


def long_logs(log: DataFrame, rows_per_chunk: int) -> DataFrame:
    """owner_id, first_seq, width, chunks: owners with over ``rows_per_chunk`` rows, with the seq range of a chunk of about that size."""
    stats = log.groupBy("owner_id").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("_last"), F.count(F.lit(1)).alias("_n"))
    pieces = F.ceil(F.col("_n") / F.lit(int(rows_per_chunk)))
    width = F.expr("(_last - first_seq) div chunks + 1")
    return stats.filter(F.col("_n") > rows_per_chunk).withColumn("chunks", pieces).select("owner_id", "first_seq", width.alias("width"), "chunks")


def find_long_logs(log: DataFrame, rows_per_chunk: int) -> DataFrame | None:
    """The rows of ``long_logs``, looked up now so that the log's keys are read once; None if there are none.

    There is at most one for every ``rows_per_chunk`` rows of the log.
    """
    long = long_logs(log, rows_per_chunk)
    found = long.collect()
    return log.sparkSession.createDataFrame(found, long.schema) if found else None


def seq_chunks(log: DataFrame, long: DataFrame) -> DataFrame:
    """Adds ``chunk``, the number of the row's slice of its owner's seq range; 0 for owners not in ``long``.

    The few figures in ``long`` are sent to every task, so the log stays where it is.
    """
    chunk = F.coalesce(F.expr("(seq - first_seq) div width"), F.lit(0)).cast("bigint")
    return log.join(F.broadcast(long), "owner_id", "left").withColumn("chunk", chunk).drop("first_seq", "width", "chunks")


def running_max_before(log: DataFrame, column: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Adds ``prior_max``: the largest ``column`` among the owner's rows with lower seq (null for the first)."""
    chunked = seq_chunks(log, long_logs(log, rows_per_chunk))
    carry = (
        chunked.groupBy("owner_id", "chunk")
        .agg(F.max(column).alias("_chunk_max"))
        .withColumn(
            "_carry",
            F.max("_chunk_max").over(
                Window.partitionBy("owner_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("owner_id", "chunk", "_carry")
    )
    inside = Window.partitionBy("owner_id", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        chunked.withColumn("_inside", F.max(column).over(inside))
        .join(carry, ["owner_id", "chunk"])
        .withColumn("prior_max", F.greatest("_inside", "_carry"))
        .drop("_inside", "_carry", "chunk")
    )

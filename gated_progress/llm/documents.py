"""Helpers shared by the operators: table access, stored intermediates and text replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.session import checkpoint_root
from gated_progress.sources.tables import table_path


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One corpus table, read by Spark alone so that any file system it knows will do."""
    return spark.read.parquet(table_path(location, name))


def stored(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder, where it outlives lost executors."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def replace_text(df: DataFrame, packed: str, columns: list[str], text: Column) -> DataFrame:
    """The documents inside struct column ``packed`` with ``text`` as their text and ``n_chars`` renewed."""
    renewed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return df.select(*[renewed.get(c, F.col(packed).getField(c)).alias(c) for c in columns])

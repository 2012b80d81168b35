"""Jobs over the side checklist and the owners' saved states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.operators import checklist as CL
from gated_progress.session import work_location
from gated_progress.sources.tables import Tables, write_table


def checklist_status(spark: SparkSession, location: str) -> DataFrame:
    """Every side-checklist item for every owner with its checked flag."""
    t = Tables(spark, location)
    return CL.checklist_status(t.plan_owners, t.side_checklist, t.checklist_states)


def checklist_item_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per item, how many owners have it checked in their saved state."""
    t = Tables(spark, location)
    return CL.item_stats(t.plan_owners, t.side_checklist, t.checklist_states)


def checklist_toggle_churn(spark: SparkSession, location: str) -> DataFrame:
    """Per item, how often owners check and then uncheck it."""
    t = Tables(spark, location)
    return CL.toggle_churn(t.side_checklist, t.checklist_states, t.checklist_toggles)


def update_checklist_states(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Apply toggles to the saved states, write the next states snapshot as JSON, return its entries."""
    t = Tables(spark, location)
    entries = CL.apply_toggles(t.checklist_states, t.checklist_toggles)
    output = output or work_location(spark, "checklist_states")
    path = write_table(CL.state_documents(t.checklist_states.select("owner_id"), entries), output, "checklist_states")
    written = spark.read.schema("owner_id BIGINT, state_json STRING").parquet(path)
    return CL.state_entries(written).select("owner_id", "item", F.col("checked"))

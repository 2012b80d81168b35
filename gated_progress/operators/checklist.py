"""The ungated side checklist: a fixed list of items and a saved state per owner.

A saved state is a JSON object from item text to boolean. Anything else (null,
empty, unreadable text, arrays) reads as an empty state, and non-boolean values
are dropped. It is parsed into MAP<STRING, VARIANT> so JSON types can be
checked: a string "true" is not a check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gated_progress.functions.expressions import whole_json


def parse_state(state_json: Column) -> Column:
    """MAP<STRING, BOOLEAN> of the boolean entries of a saved state; empty when unreadable.

    Of an item given more than once, the last entry counts.
    """

    def last_booleans(entries: Column) -> Column:
        def is_last(entry: Column, at: Column) -> Column:
            return ~F.exists(F.slice(entries, at + 2, F.size(entries)), lambda later: later["key"] == entry["key"])

        return F.filter(F.filter(entries, is_last), lambda e: F.schema_of_variant(e["value"]) == "BOOLEAN")

    # As the element of an array, the parsed state is bound to a name and not parsed again for every entry.
    state = F.array(F.map_entries(whole_json(state_json, "map<string, variant>", '{"?":true}')))
    boolean = F.get(F.transform(state, last_booleans), F.lit(0))
    typed = F.transform(boolean, lambda e: F.struct(e["key"], F.variant_get(e["value"], "$", "boolean")))
    return F.coalesce(F.map_from_entries(typed), F.create_map().cast("map<string, boolean>"))


def state_entries(states: DataFrame) -> DataFrame:
    """One row per (owner_id, item) of each saved state: owner_id, item, checked."""
    return states.select("owner_id", F.explode(parse_state(F.col("state_json"))).alias("item", "checked"))


def checklist_items(side_checklist: DataFrame) -> DataFrame:
    """One row per item slot: group_pos, item_pos (1-based in its group), item."""
    return side_checklist.select(
        F.col("position").alias("group_pos"), F.posexplode("tasks").alias("_i", "item")
    ).select("group_pos", (F.col("_i") + 1).cast("int").alias("item_pos"), "item")


def checklist_status(owners: DataFrame, side_checklist: DataFrame, states: DataFrame) -> DataFrame:
    """Every item for every owner with its checked flag; equal text in two groups shares one flag.

    The checklist is a fixed-size table folded into a single row (an ungrouped
    aggregate), so attaching it to each owner is a broadcast of one row; each
    owner row then expands into its item rows locally, with no shuffle.
    """
    one_row = side_checklist.agg(
        F.array_sort(F.collect_list(F.struct(F.col("position").alias("group_pos"), F.col("tasks").alias("items")))).alias("_groups")
    )
    per_owner = owners.select("owner_id").join(
        states.select("owner_id", parse_state(F.col("state_json")).alias("_state")), "owner_id", "left"
    )
    with_groups = per_owner.crossJoin(F.broadcast(one_row))
    groups = with_groups.select("owner_id", "_state", F.explode("_groups").alias("_g"))
    items = groups.select("owner_id", "_state", F.col("_g.group_pos").alias("group_pos"), F.posexplode("_g.items").alias("_i", "item"))
    return items.select(
        "owner_id",
        "group_pos",
        (F.col("_i") + 1).cast("int").alias("item_pos"),
        "item",
        F.coalesce(F.try_element_at("_state", F.col("item")), F.lit(False)).alias("checked"),
    )


def item_stats(owners: DataFrame, side_checklist: DataFrame, states: DataFrame) -> DataFrame:
    """Per distinct item text: owners with it checked, all owners, and the share."""
    items = checklist_items(side_checklist).select("item").distinct()
    checked = (
        state_entries(states.join(owners.select("owner_id"), "owner_id", "left_semi"))
        .filter("checked")
        .join(F.broadcast(items), "item", "left_semi")
        .groupBy("item")
        .agg(F.count_distinct("owner_id").alias("checked_owners"))
    )
    total = owners.agg(F.count(F.lit(1)).alias("owners"))
    return (
        items.join(checked, "item", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "item",
            F.coalesce("checked_owners", F.lit(0)).cast("bigint").alias("checked_owners"),
            F.col("owners").cast("bigint"),
            F.try_divide(F.coalesce("checked_owners", F.lit(0)).cast("double"), F.col("owners").cast("double")).alias("share"),
        )
    )


def apply_toggles(states: DataFrame, toggles: DataFrame) -> DataFrame:
    """The state after the toggles: per (owner_id, item) the last toggle by seq wins; others survive.

    Toggles are de-duplicated by (owner_id, seq) and reduced with ``max_by``,
    which combines map-side, so an owner with many toggles never lands in one
    task as raw rows. Output: owner_id, item, checked.
    """
    last = (
        toggles.dropDuplicates(["owner_id", "seq"])
        .groupBy("owner_id", "item")
        .agg(F.max_by("checked", "seq").alias("_toggled"))
    )
    saved = state_entries(states)
    return saved.join(last, ["owner_id", "item"], "full_outer").select(
        "owner_id", "item", F.coalesce("_toggled", "checked").alias("checked")
    )


def toggle_churn(side_checklist: DataFrame, states: DataFrame, toggles: DataFrame) -> DataFrame:
    """Per listed item: how often owners checked and unchecked it, and how many owners unchecked it.

    Only toggles that change something count; the first one is compared with the saved state.
    """
    items = checklist_items(side_checklist).select("item").filter(F.col("item").isNotNull()).distinct()
    listed = toggles.dropDuplicates(["owner_id", "seq"]).join(F.broadcast(items), "item", "left_semi")
    saved = state_entries(states).withColumnRenamed("checked", "saved")
    before = F.lag("checked").over(Window.partitionBy("owner_id", "item").orderBy("seq"))
    known = listed.join(saved, ["owner_id", "item"], "left").withColumn("before", F.coalesce(before, "saved", F.lit(False)))
    counts = known.groupBy("item").agg(
        F.count_if(F.col("checked") & ~F.col("before")).alias("checks"),
        F.count_if(~F.col("checked") & F.col("before")).alias("unchecks"),
        F.count_distinct(F.when(~F.col("checked") & F.col("before"), F.col("owner_id"))).alias("owners"),
    )
    return items.join(counts, "item", "left").na.fill(0)


def state_documents(states: DataFrame, entries: DataFrame) -> DataFrame:
    """One saved state per owner as compact JSON text: owner_id, state_json.

    Owners with a state row but no entries get '{}'.
    """
    per_owner = entries.groupBy("owner_id").agg(
        F.map_from_entries(F.collect_list(F.struct("item", "checked"))).alias("_m")
    )
    owners = states.select("owner_id").unionByName(entries.select("owner_id")).distinct()
    return owners.join(per_owner, "owner_id", "left").select(
        "owner_id", F.coalesce(F.to_json("_m"), F.lit("{}")).alias("state_json")
    )

"""Declared schemas of every stored table and document.

Schemas are fixed and never inferred: readers pass them to Spark so a missing
column reads as null instead of failing or changing type.
"""

from pyspark.sql import types as T

OWNERS = T.StructType([T.StructField("owner_id", T.LongType())])

STAGES = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
    ]
)

REPOSITORIES = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("stage_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
    ]
)

TASKS = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("repository_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
    ]
)

PROGRESS = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("link", T.StringType()),
    ]
)

METADATA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value_json", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

TEMPLATES = T.StructType(
    [
        T.StructField("template_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value_json", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

COMMAND_LOG = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("repo_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SELECTIONS = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("repo_id", T.StringType()),
    ]
)

SIDE_CHECKLIST = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("tasks", T.ArrayType(T.StringType())),
    ]
)

CHECKLIST_STATES = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("state_json", T.StringType()),
    ]
)

CHECKLIST_TOGGLES = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("item", T.StringType()),
        T.StructField("checked", T.BooleanType()),
    ]
)

# The catalog document: stages holding repositories holding tasks.
CATALOG_TASK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
    ]
)

CATALOG_REPOSITORY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("stage_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        T.StructField("tasks", T.ArrayType(CATALOG_TASK)),
    ]
)

CATALOG_STAGE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        T.StructField("repositories", T.ArrayType(CATALOG_REPOSITORY)),
    ]
)

CATALOG = T.ArrayType(CATALOG_STAGE)

# Typed commands after their JSON bodies are parsed.
COMMANDS = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("repo_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("link", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "plan_owners": OWNERS,
    "plan_stages": STAGES,
    "plan_repositories": REPOSITORIES,
    "plan_tasks": TASKS,
    "task_progress": PROGRESS,
    "checklist_metadata": METADATA,
    "catalog_templates": TEMPLATES,
    "command_log": COMMAND_LOG,
    "repo_selections": SELECTIONS,
    "side_checklist": SIDE_CHECKLIST,
    "checklist_states": CHECKLIST_STATES,
    "checklist_toggles": CHECKLIST_TOGGLES,
}

"""Change data: capture, routing rules, routing, changelogs and dimension merges.

A change row is ``(change_id, captured_at, db_name, table_name, type, before,
after)`` where the images are string maps (an absent image is an empty map).
``change_id`` is the commit sequence, so "latest" always means the largest
``change_id``, never arrival order.

The routing rule table is small (a handful of rules per source table), so Spark
broadcasts it.  Dimension merges are one
``groupBy(id)`` with ``max_by`` per column, so they combine map-side and scale
with the number of changes, not with the size of any one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DATABASES = ("shopdb",)
STARTUP_MODES = ("initial", "latest")

RULE_COLUMNS = [
    "source_table", "operate_type", "sink_type", "sink_table",
    "sink_columns", "sink_pk", "sink_extend", "kind",
]
ROUTE_COLUMNS = ["change_id", "table_name", "type", "sink_kind", "sink_table", "data"]

# Sink types of the rule table: an exact "hbase" is a dimension, an exact "kafka" a fact.
DIM_SINK_TYPE = "hbase"
FACT_SINK_TYPE = "kafka"


def empty_image() -> Column:
    return F.create_map().cast("map<string,string>")


# Operation names of the second envelope form and their first-form types.
FORM_B_TYPES = {"insert": "create", "update": "update", "bootstrap-insert": "read", "delete": "delete"}


def from_form_b(changes: DataFrame, database: str = "shopdb") -> DataFrame:
    """Normalise ``(change_id, captured_at, table, type, data)`` records to the envelope.

    The second envelope form names the table ``table``, carries only the new
    image as ``data`` and spells operations ``insert``, ``update``,
    ``bootstrap-insert`` and ``delete``; other operations are dropped.
    """
    mapping = F.create_map(*[F.lit(x) for kv in FORM_B_TYPES.items() for x in kv])
    op = mapping[F.col("type")]
    return changes.filter(op.isNotNull()).select(
        "change_id",
        "captured_at",
        F.lit(database).alias("db_name"),
        F.col("table").alias("table_name"),
        op.alias("op"),
        empty_image().alias("before"),
        F.coalesce(F.col("data"), empty_image()).alias("after"),
    )


def capture(
    snapshot: DataFrame | None,
    feed: DataFrame,
    databases: tuple[str, ...] | list[str] = DEFAULT_DATABASES,
    tables: tuple[str, ...] | list[str] | None = None,
    startup: str = "initial",
) -> DataFrame:
    """Snapshot then feed, normalised to one envelope, one row per ``change_id``.

    ``startup='latest'`` leaves out the snapshot and every ``read`` change.
    Redelivered feed rows (same ``change_id``) are copies and appear once; the
    snapshot has unique ids and is not shuffled.
    """
    if startup not in STARTUP_MODES:
        raise ValueError(f"startup must be one of {STARTUP_MODES}")

    def chosen(df: DataFrame) -> DataFrame:
        df = df.filter(F.col("db_name").isin(list(databases)))
        if tables is not None:
            df = df.filter(F.col("table_name").isin(list(tables)))
        return df.select(
            "change_id",
            "captured_at",
            "db_name",
            "table_name",
            F.lower("op").alias("type"),
            F.coalesce("before", empty_image()).alias("before"),
            F.coalesce("after", empty_image()).alias("after"),
        )

    out = chosen(feed).dropDuplicates(["change_id"])
    if startup == "initial" and snapshot is not None:
        out = chosen(snapshot).unionByName(out)
    if startup == "latest":
        out = out.filter(F.col("type") != "read")
    return out


def rule_versions(rules: DataFrame) -> DataFrame:
    """Active rules with their ``rule_seq``: the latest edit per key, deletes removed."""
    latest = rules.groupBy("source_table", "operate_type").agg(
        F.max_by(
            F.struct("rule_seq", "op", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"),
            F.col("rule_seq"),
        ).alias("r")
    )
    kind = (
        F.when(F.col("r.sink_type") == DIM_SINK_TYPE, "dim")
        .when(F.col("r.sink_type") == FACT_SINK_TYPE, "fact")
        .otherwise("none")
    )
    return latest.filter(F.lower(F.col("r.op")) != "delete").select(
        "source_table",
        "operate_type",
        F.col("r.sink_type").alias("sink_type"),
        F.col("r.sink_table").alias("sink_table"),
        F.col("r.sink_columns").alias("sink_columns"),
        F.coalesce(F.col("r.sink_pk"), F.lit("id")).alias("sink_pk"),
        F.col("r.sink_extend").alias("sink_extend"),
        kind.alias("kind"),
        F.col("r.rule_seq").alias("rule_seq"),
    )


def active_rules(rules: DataFrame) -> DataFrame:
    return rule_versions(rules).select(*RULE_COLUMNS)


def trim_image(image: Column, sink_columns: Column) -> Column:
    """Keep the image keys listed in the comma list (exact, case- and space-sensitive)."""
    wanted = F.split(sink_columns, ",")
    return F.map_filter(image, lambda k, v: F.array_contains(wanted, k))


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """First-generation routing by ``(table_name, type)``.

    Deletes are dropped.  Matched changes carry the rule's kind and sink table
    and the image trimmed to the rule's columns; unmatched changes are kept
    with kind ``unmatched`` and their full image.  Adds the rule's ``sink_pk``.
    """
    r = rules.select(
        F.col("source_table").alias("_src"),
        F.col("operate_type").alias("_op"),
        "kind", "sink_table", "sink_columns", "sink_pk",
    )
    live = changes.filter(F.col("type") != "delete")
    joined = live.join(
        r, (F.col("table_name") == F.col("_src")) & (F.col("type") == F.col("_op")), "left"
    )
    matched = F.col("_src").isNotNull()
    return joined.select(
        "change_id",
        "table_name",
        "type",
        F.when(matched, F.col("kind")).otherwise("unmatched").alias("sink_kind"),
        F.col("sink_table"),
        F.when(matched, trim_image(F.col("after"), F.col("sink_columns")))
        .otherwise(F.col("after"))
        .alias("data"),
        "sink_pk",
    )


def route_dims_by_table(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Second-generation dimension routing: match on table name alone.

    Keeps create, update and read (snapshot) changes of tables that have a
    dimension rule; the image is trimmed to that rule's columns.
    """
    dim_rules = (
        rules.filter(F.col("kind") == "dim")
        .groupBy("source_table")
        .agg(F.max_by(F.struct("sink_table", "sink_columns", "sink_pk"), F.col("rule_seq")).alias("r"))
        .select(
            F.col("source_table").alias("_src"),
            F.col("r.sink_table").alias("sink_table"),
            F.col("r.sink_columns").alias("sink_columns"),
            F.col("r.sink_pk").alias("sink_pk"),
        )
    )
    kept = changes.filter(F.col("type").isin("create", "update", "read"))
    joined = kept.join(dim_rules, F.col("table_name") == F.col("_src"), "inner")
    return joined.select(
        "change_id",
        "table_name",
        "type",
        "sink_table",
        trim_image(F.col("after"), F.col("sink_columns")).alias("data"),
        "sink_pk",
    )


def dimension_specs(rules: DataFrame) -> DataFrame:
    """One declaration per dimension table: ``sink_table, pk, columns, extend``.

    When rules of one table disagree, the rule with the largest ``rule_seq`` wins.
    """
    latest = (
        rules.filter(F.col("kind") == "dim")
        .groupBy("sink_table")
        .agg(F.max_by(F.struct("sink_pk", "sink_columns", "sink_extend"), F.col("rule_seq")).alias("r"))
    )
    return latest.select(
        "sink_table",
        F.col("r.sink_pk").alias("pk"),
        F.split(F.col("r.sink_columns"), ",").alias("columns"),
        F.col("r.sink_extend").alias("extend"),
    )


def merge_columns(rows: DataFrame, columns: list[str], pk: str = "id") -> DataFrame:
    """Last written value per key and column.

    ``rows`` has ``change_id`` and ``data`` (a string map).  For each column,
    the value comes from the change with the largest ``change_id`` whose data
    carries the key; an explicit null clears, an absent key leaves the value.
    """
    aggs = [
        F.max_by(F.col("data")[c], F.when(F.map_contains_key("data", c), F.col("change_id"))).alias(c)
        for c in columns if c != pk
    ]
    keyed = rows.select(F.col("data")[pk].alias(pk), "change_id", "data").filter(F.col(pk).isNotNull())
    return keyed.groupBy(pk).agg(*aggs) if aggs else keyed.select(pk).distinct()


def changelog(changes: DataFrame, table: str = "user_info") -> DataFrame:
    """Withdraw/add records of one table in commit order.

    read and create add ``after``; update withdraws ``before`` then adds
    ``after``; delete withdraws ``before``.
    """

    def rec(step: int, is_add: bool, image: str) -> Column:
        return F.struct(
            F.lit(step).alias("step"), F.lit(is_add).alias("is_add"), F.col(image).alias("image")
        )

    t = F.col("type")
    records = (
        F.when(t.isin("read", "create"), F.array(rec(1, True, "after")))
        .when(t == "update", F.array(rec(1, False, "before"), rec(2, True, "after")))
        .when(t == "delete", F.array(rec(1, False, "before")))
    )
    return (
        changes.filter(F.col("table_name") == table)
        .select("change_id", F.inline(records))
        .select("change_id", "step", "is_add", F.col("image")["id"].alias("id"), "image")
    )


def current_state(changes: DataFrame, table: str = "order_info") -> DataFrame:
    """Latest image per key of one table; a deciding delete removes the key."""
    rows = changes.filter(F.col("table_name") == table)
    key = F.when(F.col("type") == "delete", F.col("before")["id"]).otherwise(F.col("after")["id"])
    latest = (
        rows.select(key.alias("id"), "change_id", "type", "after")
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("change_id", "type", "after"), F.col("change_id")).alias("l"))
    )
    return latest.filter(F.col("l.type") != "delete").select(
        "id", F.col("l.change_id").alias("change_id"), F.col("l.after").alias("image")
    )

"""Change-data jobs: capture, rules, routing, dimensions, changelogs and table state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.operators import changes as C
from martlane.session import run_dir
from martlane.sources import dimensions, topics
from martlane.sources.tables import CATALOG_SNAPSHOT, DB_CHANGES, SINK_RULES, read_table

# Columns the warehouse reads from each dimension (key first).
DIMENSIONS = {
    "dim_user_info": ["id", "login_name", "name", "user_level", "birthday", "gender",
                      "create_time", "operate_time"],
    "dim_sku_info": ["id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id",
                     "category3_id", "create_time"],
    "dim_spu_info": ["id", "spu_name", "category3_id", "tm_id"],
    "dim_base_trademark": ["id", "tm_name"],
    "dim_base_category3": ["id", "name"],
    "dim_base_province": ["id", "name", "region_id", "area_code", "iso_code", "iso_3166_2"],
}

# What each dimension is called where facts look it up.
DIMENSION_ROLES = {
    "users": "dim_user_info",
    "provinces": "dim_base_province",
    "skus": "dim_sku_info",
    "spus": "dim_spu_info",
    "trademarks": "dim_base_trademark",
    "categories": "dim_base_category3",
}


def captured(
    spark: SparkSession,
    source_dir: str,
    tables: list[str] | None = None,
    databases: tuple[str, ...] = C.DEFAULT_DATABASES,
    startup: str = "initial",
) -> DataFrame:
    """The normalised change envelope (lazy), optionally limited to some tables."""
    return C.capture(
        read_table(spark, source_dir, CATALOG_SNAPSHOT),
        read_table(spark, source_dir, DB_CHANGES),
        databases=databases,
        tables=tables,
        startup=startup,
    )


def rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rule_versions(read_table(spark, source_dir, SINK_RULES))


def change_capture(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    databases: tuple[str, ...] = C.DEFAULT_DATABASES,
    tables: list[str] | None = None,
    startup: str = "initial",
) -> DataFrame:
    """Capture the shop database into the raw change topic."""
    out = output_dir or run_dir(spark, "change_capture")
    rows = captured(spark, source_dir, tables, databases, startup)
    topics.write_topic(rows, f"{out}/ods_base_db")
    return topics.read_topic(spark, f"{out}/ods_base_db", rows.schema)


def active_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The routing rules in force: latest edit per rule key, deleted rules removed."""
    return C.active_rules(read_table(spark, source_dir, SINK_RULES))


def routed(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Routed non-delete changes (lazy), with the rule's ``sink_pk``."""
    return C.route(captured(spark, source_dir, tables), rules(spark, source_dir))


def upsert_dimensions(spark: SparkSession, source_dir: str, dim_rows: DataFrame, root: str, batch_id: int = 0) -> None:
    """Create the missing dimension tables below ``root`` and apply one batch of routed rows to all of them."""
    dimensions.create_tables(C.dimension_specs(rules(spark, source_dir)), root)
    dimensions.append_batch(dim_rows, root, batch_id)


def change_route(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """First-generation routing: facts to one topic per sink table, dimensions upserted.

    The routed changes are written once; facts, dimension upserts and the
    returned rows are all cut from that written copy.
    """
    out = output_dir or run_dir(spark, "change_route")
    rows = routed(spark, source_dir)
    topics.write_table(rows, f"{out}/routed")
    written = topics.read_table(spark, f"{out}/routed", rows.schema)
    upsert_dimensions(spark, source_dir, written.filter(F.col("sink_kind") == "dim"), f"{out}/dims")
    facts = written.filter(F.col("sink_kind") == "fact").select(
        "sink_table", F.to_json("data").alias("value")
    )
    facts.write.mode("errorifexists").partitionBy("sink_table").text(f"{out}/topics")
    return written.select(*C.ROUTE_COLUMNS)


def dim_route_v2(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Second-generation dimension routing by table name, upserting every dimension."""
    out = output_dir or run_dir(spark, "dim_route_v2")
    rows = C.route_dims_by_table(captured(spark, source_dir), rules(spark, source_dir))
    topics.write_table(rows, f"{out}/routed")
    written = topics.read_table(spark, f"{out}/routed", rows.schema)
    upsert_dimensions(spark, source_dir, written, f"{out}/dims")
    return written.select("change_id", "table_name", "type", "sink_table", "data")


def dim_table_create(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Declare every dimension table from its rule and create the missing ones."""
    out = output_dir or run_dir(spark, "dim_table_create")
    dimensions.create_tables(C.dimension_specs(rules(spark, source_dir)), f"{out}/dims")
    return dimensions.tables(spark, f"{out}/dims")


def dimension_sources(spark: SparkSession, source_dir: str) -> dict[str, list[str]]:
    """Source tables feeding each dimension table, from the (small) rule table."""
    rows = (
        rules(spark, source_dir)
        .filter(F.col("kind") == "dim")
        .select("sink_table", "source_table")
        .distinct()
        .collect()
    )
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.sink_table, []).append(r.source_table)
    return out


def routed_dimension_rows(spark: SparkSession, source_dir: str, sources: dict[str, list[str]]) -> DataFrame:
    """Routed rows of every dimension table, from one scan of their source tables.

    All dimensions share this plan, so Spark reads and de-duplicates the
    dimension changes once however many dimensions a job looks up.
    """
    tables = sorted({t for ts in sources.values() for t in ts})
    return routed(spark, source_dir, tables).filter(F.col("sink_kind") == "dim")


def _dimension_rows(spark: SparkSession, source_dir: str, sink_table: str) -> DataFrame:
    """Routed dimension rows of one sink table, scanning only its source tables."""
    sources = dimension_sources(spark, source_dir)
    return routed(spark, source_dir, sorted(sources.get(sink_table, []))).filter(
        (F.col("sink_kind") == "dim") & (F.col("sink_table") == sink_table)
    )


def current_dimensions(
    spark: SparkSession, source_dir: str, sink_tables: list[str]
) -> dict[str, DataFrame]:
    """Current values of several dimensions (lazy), sharing one routed scan.

    Columns are those the warehouse reads (``DIMENSIONS``); the key is ``id``.
    """
    sources = dimension_sources(spark, source_dir)
    shared = routed_dimension_rows(spark, source_dir, {t: sources.get(t, []) for t in sink_tables})
    out = {}
    for table in sink_tables:
        cols = DIMENSIONS[table]
        rows = shared.filter(F.col("sink_table") == table)
        out[table] = C.merge_columns(rows, cols, "id").select(*cols)
    return out


def current_dimension(spark: SparkSession, source_dir: str, sink_table: str) -> DataFrame:
    """Current values of one dimension merged from snapshot and changes (lazy)."""
    cols = DIMENSIONS[sink_table]
    rows = _dimension_rows(spark, source_dir, sink_table)
    return C.merge_columns(rows, cols, "id").select(*cols)


def _dimension_job(spark, source_dir, sink_table, output_dir) -> DataFrame:
    out = output_dir or run_dir(spark, sink_table)
    upsert_dimensions(spark, source_dir, _dimension_rows(spark, source_dir, sink_table), f"{out}/dims")
    return dimensions.current(spark, f"{out}/dims", sink_table, DIMENSIONS[sink_table])


def dim_user_current(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current user dimension, merged from the changes in its dimension table."""
    return _dimension_job(spark, source_dir, "dim_user_info", output_dir)


def dim_sku_current(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current sku dimension, merged from the changes in its dimension table."""
    return _dimension_job(spark, source_dir, "dim_sku_info", output_dir)


def dim_spu_current(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current spu dimension, merged from the changes in its dimension table."""
    return _dimension_job(spark, source_dir, "dim_spu_info", output_dir)


def dim_trademark_current(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current brand dimension, merged from the changes in its dimension table."""
    return _dimension_job(spark, source_dir, "dim_base_trademark", output_dir)


def dim_category3_current(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current leaf-category dimension, merged from the changes in its dimension table."""
    return _dimension_job(spark, source_dir, "dim_base_category3", output_dir)


def dim_province_current(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current province dimension, merged from the changes in its dimension table."""
    return _dimension_job(spark, source_dir, "dim_base_province", output_dir)


def changelog_retract(spark: SparkSession, source_dir: str, table: str = "user_info") -> DataFrame:
    """Withdraw and add records of one captured table in commit order."""
    return C.changelog(captured(spark, source_dir, [table]), table)


def table_current_state(spark: SparkSession, source_dir: str, table: str = "order_info") -> DataFrame:
    """Latest image per key of one captured table, deleted keys removed."""
    return C.current_state(captured(spark, source_dir, [table]), table)


# Jobs of this module, by name.
JOBS = [
    "change_capture",
    "active_rules",
    "change_route",
    "dim_route_v2",
    "changelog_retract",
    "table_current_state",
    "dim_table_create",
    "dim_user_current",
    "dim_sku_current",
    "dim_spu_current",
    "dim_trademark_current",
    "dim_category3_current",
    "dim_province_current",
]

"""Cleaning and splitting the app behaviour log.

A raw log row is ``(log_id, arrived_at, line)``; ``line`` is the JSON message
the app sent.  Each message is parsed once into a VARIANT and its fields are
read by path.  Rows that repeat a ``log_id`` are copies of one message and
count once; equal lines under different ``log_id`` are separate messages.

A message is *clean* when it is one JSON object, its ``common`` object has a
non-empty string ``mid`` and its ``ts`` is a JSON integer or a string of
decimal digits.  Everything else is dirty and is quarantined verbatim.

The new-visitor flag sent by devices is unreliable.  Both corrections are
computed as a per-device aggregate (the device's first event or first claim)
joined back to the events.  The aggregate is combined map-side, so a device
that sends a large share of all messages never lands in one task, and the
join back is a plain equi-join that AQE can split when a device is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions import values as V
from martlane.functions.timefmt import local_date

DIGITS_RE = r"\A[0-9]+\z"
# The fields of a message that events are made of.  Those whose JSON type matters stay VARIANTs.
FIELDS = """struct<
    common: struct<uid: string, vc: string, ch: string, ar: string, is_new: string, os: string, md: string, ba: string>,
    page: struct<page_id: string, last_page_id: string, item: string, item_type: string, during_time: variant, source_type: string>,
    start: variant,
    error: variant,
    displays: array<struct<display_type: string, item: string, item_type: string, pos_id: variant>>,
    actions: array<struct<action_id: string, item: string, item_type: string, ts: variant>>>"""


def _message_ts(v: Column) -> Column:
    kind = V.json_type(v, "$.ts")
    raw = V.text(v, "$.ts")
    return F.when(kind == "BIGINT", F.try_variant_get(v, "$.ts", "bigint")).when(
        (kind == "STRING") & raw.rlike(DIGITS_RE), raw.try_cast("bigint")
    )


def parse_messages(app_log: DataFrame) -> DataFrame:
    """Raw rows plus the parsed message ``v``, its ``mid``, ``ts`` and ``is_clean``.

    Narrow: no shuffle.  Copies of a message are still present.  They are
    exploded from an array of one, which keeps filters on them behind the parsing;
    moved before it, they would parse the line again for every field they look at.
    """
    parsed = app_log.select("log_id", "arrived_at", "line", V.parse_json("line").alias("v"))
    v = F.col("v")
    mid = V.text(v, "$.common.mid")
    mid_ok = (V.json_type(v, "$.common.mid") == "STRING") & (F.length(mid) > 0)
    ts = _message_ts(v)
    found = F.struct(mid.alias("mid"), ts.alias("ts"), F.coalesce(mid_ok & ts.isNotNull(), F.lit(False)).alias("is_clean"))
    return parsed.select("*", F.explode(F.array(found)).alias("found")).select(
        "log_id",
        "arrived_at",
        "line",
        "v",
        "found.is_clean",
        F.when(F.col("found.is_clean"), F.col("found.mid")).alias("mid"),
        F.when(F.col("found.is_clean"), F.col("found.ts")).alias("ts"),
    )


def quarantine(app_log: DataFrame) -> DataFrame:
    """One row per message: ``log_id, is_dirty, mid, ts, line``."""
    return (
        parse_messages(app_log)
        .select("log_id", (~F.col("is_clean")).alias("is_dirty"), "mid", "ts", "line")
        .dropDuplicates(["log_id"])
    )


def _display_struct(e: Column) -> Column:
    return F.struct(
        e["display_type"].alias("display_type"),
        e["item"].alias("item"),
        e["item_type"].alias("item_type"),
        V.integer(e["pos_id"], "$", "int").alias("pos_id"),
    )


def _action_struct(e: Column) -> Column:
    return F.struct(
        e["action_id"].alias("action_id"),
        e["item"].alias("item"),
        e["item_type"].alias("item_type"),
        V.integer(e["ts"], "$").alias("ts"),
    )


def extract_events(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fields of parsed clean messages (no de-duplication).

    All fields are taken out of the message in one pass.  ``keep`` names
    further columns of ``parsed`` to carry along.
    """
    fields = parsed.select("log_id", "arrived_at", "mid", "ts", F.try_variant_get("v", "$", FIELDS).alias("m"), *(keep or []))
    start, error = F.col("m.start"), F.col("m.error")
    has_start = V.is_present(start, "$")
    return fields.select(
        "log_id",
        "arrived_at",
        "mid",
        "ts",
        *[F.col(f"m.common.{name}").alias(name) for name in ("uid", "vc", "ch", "ar")],
        F.col("m.common.is_new").alias("claimed"),
        *[F.col(f"m.common.{name}").alias(name) for name in ("os", "md", "ba")],
        has_start.alias("has_start"),
        (has_start & (F.coalesce(V.text(start, "$"), F.lit("")) != "")).alias("start_nonempty"),
        V.is_present(error, "$").alias("has_error"),
        F.col("m.page").isNotNull().alias("page_is_object"),
        *[F.col(f"m.page.{name}").alias(name) for name in ("page_id", "last_page_id", "item", "item_type")],
        V.integer(F.col("m.page.during_time"), "$").alias("during_time"),
        F.col("m.page.source_type").alias("source_type"),
        V.text(start, "$.entry").alias("entry"),
        *[V.integer(start, f"$.{name}").alias(name) for name in ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")],
        V.integer(error, "$.error_code").alias("error_code"),
        V.text(error, "$.msg").alias("msg"),
        F.transform("m.displays", _display_struct).alias("displays"),
        F.transform("m.actions", _action_struct).alias("actions"),
        *(keep or []),
    )


def messages(app_log: DataFrame) -> DataFrame:
    """Every message once, parsed: the clean fields (see ``clean_events``) plus
    ``is_clean`` and ``dirty_line`` (the raw line of a dirty message, else null).

    Jobs that need both the clean events and the quarantine derive them from
    this one frame, so each line is parsed once and Spark reuses the single
    de-duplication exchange for both.
    """
    parsed = parse_messages(app_log).withColumn(
        "dirty_line", F.when(~F.col("is_clean"), F.col("line"))
    )
    return extract_events(parsed, keep=["is_clean", "dirty_line"]).dropDuplicates(["log_id"])


def clean_events(app_log: DataFrame) -> DataFrame:
    """One row per clean message with every field the jobs read.

    Columns: log_id, arrived_at, mid, ts, uid, vc, ch, ar, claimed (the sent
    is_new), os, md, ba, has_start (present and not null), start_nonempty
    (also not an empty string), has_error, page_is_object, page_id,
    last_page_id, item, item_type, during_time, source_type, the start timings,
    error_code, msg, displays and actions (arrays of structs).

    Fields are extracted before the copies are removed, so the shuffle on
    ``log_id`` carries only the typed columns a query keeps (Catalyst prunes
    the rest), never the raw line.
    """
    return messages(app_log).filter("is_clean").drop("is_clean", "dirty_line")


# ---------------------------------------------------------------- new flags


def new_flag_first_event(events: DataFrame) -> DataFrame:
    """Only a device's first event claiming ``is_new = "1"`` keeps the claim.

    Order is ``(ts, log_id)``.  Adds ``is_new``; ``claimed`` keeps the sent value.
    """
    first_claim = (
        events.filter(F.col("claimed") == "1")
        .groupBy("mid")
        .agg(F.min(F.struct("ts", "log_id")).getField("log_id").alias("_first_claim"))
    )
    is_new = F.when(
        F.col("claimed") == "1",
        F.when(F.col("log_id") == F.col("_first_claim"), "1").otherwise("0"),
    ).otherwise(F.col("claimed"))
    return (
        events.join(first_claim, "mid", "left")
        .withColumn("is_new", is_new)
        .drop("_first_claim")
    )


def first_day_anchors(events: DataFrame, order: tuple[str, ...] = ("ts", "log_id")) -> DataFrame:
    """``mid, anchor``: the local date on which each device counts as new.

    Its first event (by ``order``) fixes it: the event's date if it claims "1",
    else the day before.
    """
    first = events.groupBy("mid").agg(F.min(F.struct(*dict.fromkeys([*order, "ts", "claimed"]))).alias("_f"))
    first_date = local_date("_f.ts")
    return first.select("mid", F.when(F.col("_f.claimed") == "1", first_date).otherwise(F.date_sub(first_date, 1)).alias("anchor"))


def flag_by_anchor(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Claims of "1" hold on the device's anchor date only.  Adds ``is_new``."""
    is_new = F.when(
        F.col("claimed") == "1",
        F.when(local_date("ts") == F.col("_anchor"), "1").otherwise("0"),
    ).otherwise(F.col("claimed"))
    known = anchors.select("mid", F.col("anchor").alias("_anchor"))
    return events.join(known, "mid", "left").withColumn("is_new", is_new).drop("_anchor")


def new_flag_first_day(events: DataFrame) -> DataFrame:
    """A device counts as new only on the local date of its first event (by ``ts``, then ``log_id``).  Adds ``is_new``."""
    return flag_by_anchor(events, first_day_anchors(events))


# ---------------------------------------------------------------- topic split

SPLIT_V1_COLUMNS = ["topic", "log_id", "ord", "mid", "ts", "is_new", "page_id", "item", "item_type"]
SPLIT_V2_COLUMNS = SPLIT_V1_COLUMNS + ["action_id"]

def _null_int() -> Column:
    return F.lit(None).cast("int")


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _record(topic, ord_, page_id, item, item_type, action_id=None) -> Column:
    return F.struct(
        F.lit(topic).alias("topic"),
        ord_.alias("ord"),
        page_id.alias("page_id"),
        item.alias("item"),
        item_type.alias("item_type"),
        (action_id if action_id is not None else _null_str()).alias("action_id"),
    )


def _indexed(arr: Column, make) -> Column:
    return F.transform(F.coalesce(arr, F.array()), lambda e, i: make(e, (i + 1).cast("int")))


def split_v1(events: DataFrame) -> DataFrame:
    """First-generation split into start, page and display records.

    ``events`` must carry the corrected ``is_new``.  Each event becomes an
    array of records that is inlined in one pass: no union, no second scan.
    """
    start = F.col("start_nonempty")
    start_rec = F.array(_record("start", _null_int(), _null_str(), _null_str(), _null_str()))
    page_rec = F.array(
        _record("page", _null_int(), F.col("page_id"), F.col("item"), F.col("item_type"))
    )
    display_recs = _indexed(
        F.col("displays"),
        lambda e, i: _record("display", i, F.col("page_id"), e["item"], e["item_type"]),
    )
    records = F.when(start, start_rec).otherwise(F.concat(page_rec, display_recs))
    return _inline_records(events, records).select(*SPLIT_V1_COLUMNS)


def split_v2(events: DataFrame) -> DataFrame:
    """Second-generation split into error, start, page, display and action records.

    An event with an error yields an error record and continues.  Start events
    (non-null ``start``) yield a start record; every other event yields a page
    record and one record per display and per action.  Display and action
    records carry the page's id, device and time.
    """
    start = F.col("has_start")
    page_id_or_null = F.when(start, _null_str()).otherwise(F.col("page_id"))
    error_rec = F.when(
        F.col("has_error"),
        F.array(_record("error", _null_int(), page_id_or_null, F.col("item"), F.col("item_type"))),
    ).otherwise(F.array())
    start_rec = F.array(_record("start", _null_int(), _null_str(), F.col("item"), F.col("item_type")))
    page_rec = F.array(
        _record("page", _null_int(), F.col("page_id"), F.col("item"), F.col("item_type"))
    )
    display_recs = _indexed(
        F.col("displays"),
        lambda e, i: _record("display", i, F.col("page_id"), e["item"], e["item_type"]),
    )
    action_recs = _indexed(
        F.col("actions"),
        lambda e, i: _record(
            "action", i, F.col("page_id"), e["item"], e["item_type"], e["action_id"]
        ),
    )
    records = F.concat(
        error_rec,
        F.when(start, start_rec).otherwise(F.concat(page_rec, display_recs, action_recs)),
    )
    return _inline_records(events, records).select(*SPLIT_V2_COLUMNS)


def _inline_records(events: DataFrame, records: Column) -> DataFrame:
    return events.select("log_id", "mid", "ts", "is_new", F.inline(records))


# ---------------------------------------------------------------- detail tables


def display_exposures(events: DataFrame) -> DataFrame:
    """One row per element of a page's ``displays``, with the page's context."""
    pages = events.filter(~F.col("has_start"))
    return pages.select(
        "log_id", "mid", "ts", "page_id", F.posexplode("displays").alias("pos", "d")
    ).select(
        "log_id",
        (F.col("pos") + 1).cast("int").alias("ord"),
        "mid",
        "ts",
        "page_id",
        F.col("d.display_type").alias("display_type"),
        F.col("d.item").alias("item"),
        F.col("d.item_type").alias("item_type"),
        F.col("d.pos_id").alias("pos_id"),
    )


def page_actions(events: DataFrame) -> DataFrame:
    """One row per element of a page's ``actions``, stamped with the page's ``ts``."""
    pages = events.filter(~F.col("has_start"))
    return pages.select(
        "log_id", "mid", "ts", "page_id", F.posexplode("actions").alias("pos", "a")
    ).select(
        "log_id",
        (F.col("pos") + 1).cast("int").alias("ord"),
        "mid",
        "ts",
        "page_id",
        F.col("a.action_id").alias("action_id"),
        F.col("a.item").alias("item"),
        F.col("a.item_type").alias("item_type"),
    )


def error_log(events: DataFrame) -> DataFrame:
    """Every clean event reporting an app error, start or page."""
    start = F.col("has_start")
    return events.filter("has_error").select(
        "log_id",
        "mid",
        "ts",
        F.when(start, "start").otherwise("page").alias("kind"),
        F.when(start, _null_str()).otherwise(F.col("page_id")).alias("page_id"),
        "error_code",
        "msg",
    )


def start_log(events: DataFrame) -> DataFrame:
    """App launches with device, version, channel, area and launch timings."""
    return events.filter("has_start").select(
        "log_id",
        "mid",
        "uid",
        "vc",
        "ch",
        "ar",
        "is_new",
        "ts",
        "entry",
        "loading_time",
        "open_ad_id",
        "open_ad_ms",
        "open_ad_skip_ms",
    )


def raw_archive_rows(app_log: DataFrame) -> DataFrame:
    """``log_id, dt, line``: each message once, dated by its local arrival date."""
    return (
        app_log.select(
            "log_id",
            local_date(F.unix_millis("arrived_at")).alias("dt"),
            "line",
        )
        .dropDuplicates(["log_id"])
    )

"""Splitting valid behaviour-log records into page, start, error, display and action facts.

The new-visitor flag is repaired per device: the device's first valid record in arrival order fixes
its first-visit date F (the record's UTC date when it says ``is_new = '1'``, else the day before), and
a later ``'1'`` on any other date becomes ``'0'``. F is a per-device aggregate (``min_by`` with partial
aggregation), joined back to the records; adaptive skew-join splitting keeps a hot device from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.time import utc_date_of_ms
from martflow.operators.materialize import fence
from martflow.operators.ordering import first_by_key
from martflow.sources.app_log import log_rejects, valid_records
from martflow.sources.topics import MESSAGE_ID, arrival_order, one_per_message

COMMON_FIELDS = ["mid", "uid", "sid", "vc", "ch", "ar", "is_new"]
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "during_time"]
START_FIELDS = ["entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]
PAGE_COLUMNS = [*MESSAGE_ID, *COMMON_FIELDS, *PAGE_FIELDS, "ts"]


def flat(valid: DataFrame, extra: list | None = None) -> DataFrame:
    """Valid records with their device context and page fields as columns; copies are kept."""
    common = F.col("common")
    page = F.col("page")
    return valid.select(
        *MESSAGE_ID,
        "arrival_time",
        F.col("start").isNotNull().alias("has_start"),
        *[common[f].alias(f) for f in COMMON_FIELDS],
        *[page[f].alias(f) for f in PAGE_FIELDS],
        "ts",
        *(extra or []),
    )


def flat_records(valid: DataFrame, extra: list | None = None) -> DataFrame:
    """One row per valid message with its device context, page fields and ``has_start``.

    Jobs that read the log in several branches (first visits, page views, facts) start from this
    table, so the branches share the one parse and de-duplication.
    """
    return fence(one_per_message(flat(valid, extra)))


def chosen_views(valid: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """The page views that meet ``keep``, one per message, with ``columns`` beside the message id.

    Rows and columns are chosen before the de-duplication, so it shuffles only what the job reads.
    """
    return one_per_message(page_records(flat(valid)).filter(keep).select(*MESSAGE_ID, *columns))


def device_records(valid: DataFrame) -> DataFrame:
    """What ``first_visits`` reads of valid records. Copies don't change a first record, so they may stay."""
    return valid.select("mid", "arrival_time", *MESSAGE_ID, "ts", F.col("common")["is_new"].alias("is_new"))


def first_visits(records: DataFrame) -> DataFrame:
    """``mid, first_visit_date`` from each device's first valid record in arrival order."""
    rows = records.select("mid", "arrival_time", *MESSAGE_ID, "ts", "is_new")
    first = first_by_key(rows, ["mid"], arrival_order(), ["ts", "is_new"], prefix="first_")
    day = utc_date_of_ms("first_ts")
    fixed = F.when(F.col("first_is_new") == "1", day).otherwise(F.date_sub(day, 1))
    return first.select("mid", fixed.alias("first_visit_date"))


def repaired_flag(is_new: str = "is_new", ts: str = "ts", first: str = "first_visit_date"):
    """The repaired new-visitor flag given the record's claim, time and the device's first-visit date."""
    claims_new = F.col(is_new) == "1"
    return F.when(claims_new & (utc_date_of_ms(ts) != F.col(first)), F.lit("0")).otherwise(F.col(is_new))


def with_repaired_is_new(records: DataFrame, visits: DataFrame) -> DataFrame:
    """Replace ``is_new`` by its repaired value (records carry ``mid``, ``ts`` and ``is_new``)."""
    joined = records.join(visits, on="mid", how="left")
    return joined.withColumn("is_new", repaired_flag()).drop("first_visit_date")


def page_records(records: DataFrame) -> DataFrame:
    """Page views: valid records without ``start``."""
    return records.filter(~F.col("has_start"))


def start_rows(records: DataFrame) -> DataFrame:
    return records.filter(F.col("has_start"))


def error_records(valid: DataFrame, dedupe: bool = True) -> DataFrame:
    err = F.col("err")
    once = one_per_message if dedupe else (lambda d: d)
    return once(
        valid.filter(err.isNotNull()).select(
            *MESSAGE_ID,
            F.col("common")["mid"].alias("mid"),
            err["error_code"].alias("error_code"),
            err["msg"].alias("msg"),
            "ts",
        )
    )


def display_rows(valid: DataFrame, visits: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per displayed item of a page view, with the repaired new-visitor flag.

    Displays are exploded before de-duplication, so the shuffle moves flat rows.
    """
    common = F.col("common")
    parents = valid.filter(F.col("start").isNull() & (F.size("displays") > 0))
    exploded = parents.select(
        *MESSAGE_ID,
        common["mid"].alias("mid"),
        common["uid"].alias("uid"),
        common["is_new"].alias("is_new"),
        F.col("page")["page_id"].alias("page_id"),
        "ts",
        F.posexplode("displays").alias("pos", "d"),
    )
    d = F.col("d")
    once = one_per_message if dedupe else (lambda d: d)
    rows = once(
        exploded.select(
            *MESSAGE_ID, "pos", "mid", "uid", "is_new", "page_id",
            d["display_type"].alias("display_type"), d["item"].alias("item"),
            d["item_type"].alias("item_type"), d["pos_id"].alias("pos_id"), "ts",
        )
    )
    return with_repaired_is_new(rows, visits).select(
        *MESSAGE_ID, "pos", "mid", "uid", "is_new", "page_id", "display_type", "item", "item_type", "pos_id", "ts"
    )


def action_rows(valid: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per action of a page view; the action's own time is kept as ``action_ts``."""
    common = F.col("common")
    parents = valid.filter(F.col("start").isNull() & (F.size("actions") > 0))
    exploded = parents.select(
        *MESSAGE_ID,
        common["mid"].alias("mid"),
        common["uid"].alias("uid"),
        F.col("page")["page_id"].alias("page_id"),
        "ts",
        F.posexplode("actions").alias("pos", "a"),
    )
    a = F.col("a")
    once = one_per_message if dedupe else (lambda d: d)
    return once(
        exploded.select(
            *MESSAGE_ID, "pos", "mid", "uid", "page_id",
            a["action_id"].alias("action_id"), a["item"].alias("item"), a["item_type"].alias("item_type"),
            a["ts"].try_cast("bigint").alias("action_ts"), "ts",
        )
    )


def repaired_audit(records: DataFrame) -> DataFrame:
    """Records whose new-visitor claim was overturned by the repair."""
    joined = records.filter(F.col("is_new") == "1").join(first_visits(records), on="mid", how="inner")
    day = utc_date_of_ms("ts")
    return joined.filter(day != F.col("first_visit_date")).select(
        *MESSAGE_ID,
        "mid",
        day.alias("visit_date"),
        "first_visit_date",
        F.lit("1").alias("is_new_sent"),
    )


def split(parsed: DataFrame, visits: DataFrame) -> dict[str, DataFrame]:
    """The five facts and the rejects of a parsed log with one row per message, given ``visits`` by device.

    All come from the same parsed rows; keep these (``persist``) to parse the log once for all outputs.
    """
    valid = valid_records(parsed)
    start = F.col("start")
    records = with_repaired_is_new(flat(valid, [start[f].alias(f) for f in START_FIELDS]), visits)
    return {
        "page": page_records(records).select(*PAGE_COLUMNS, "arrival_time"),
        "start": start_rows(records).select(*MESSAGE_ID, *COMMON_FIELDS, *START_FIELDS, "ts"),
        "err": error_records(valid, dedupe=False),
        "display": display_rows(valid, visits, dedupe=False),
        "action": action_rows(valid, dedupe=False),
        "rejects": log_rejects(parsed, dedupe=False),
    }

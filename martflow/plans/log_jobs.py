"""Jobs over the behaviour log: cleaning, repair, splitting, keywords, visitors and traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import segment
from martflow.functions.time import utc_date_of_ms
from martflow.operators import log_split as L
from martflow.operators.summaries import daily, tumbling
from martflow.operators.visitors import first_of_day, login_flags
from martflow.sources.app_log import log_rejects as _log_rejects
from martflow.sources.app_log import parse_app_log, valid_records
from martflow.sources.topics import MESSAGE_ID, raw_once, read_landed, table_path


def _valid(spark: SparkSession, input_dir: str, sections: list[str] | None = None) -> DataFrame:
    """Valid records with the core sections and the optional ``sections`` (none by default)."""
    raw = read_landed(spark, table_path(input_dir, "app_log"))
    return valid_records(parse_app_log(raw, sections or []))


def _records(spark: SparkSession, input_dir: str, extra: list | None = None) -> DataFrame:
    """Valid records, one per message, flattened (see ``flat_records``)."""
    return L.flat_records(_valid(spark, input_dir), extra)


def _page_views(spark: SparkSession, input_dir: str, repair: bool) -> DataFrame:
    """Page views (valid records without start), one per message, with arrival_time kept."""
    records = _records(spark, input_dir)
    views = L.page_records(records)
    if repair:
        views = L.with_repaired_is_new(views, L.first_visits(records))
    return views


def log_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantined behaviour-log messages with the first reason that applies."""
    return _log_rejects(parse_app_log(read_landed(spark, table_path(input_dir, "app_log")), []))


def base_log_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Page facts: valid records without start, with the repaired new-visitor flag."""
    return _page_views(spark, input_dir, repair=True).select(*L.PAGE_COLUMNS)


def start_log_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    start = F.col("start")
    records = _records(spark, input_dir, [start[f].alias(f) for f in L.START_FIELDS])
    return L.with_repaired_is_new(L.start_rows(records), L.first_visits(records)).select(
        *MESSAGE_ID, *L.COMMON_FIELDS, *L.START_FIELDS, "ts"
    )


def error_log_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return L.error_records(_valid(spark, input_dir, ["err"]))


def display_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    valid = _valid(spark, input_dir, ["displays"])
    return L.display_rows(valid, L.first_visits(L.device_records(valid)))


def action_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return L.action_rows(_valid(spark, input_dir, ["actions"]))


def device_first_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """First-visit date of each device; copies do not change a first row, so no de-duplication."""
    return L.first_visits(L.device_records(_valid(spark, input_dir)))


def log_split(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """All facts and the rejects of the log, by name, from rows that are parsed once and kept."""
    parsed = parse_app_log(raw_once(read_landed(spark, table_path(input_dir, "app_log")))).persist()
    return L.split(parsed, L.first_visits(L.device_records(valid_records(parsed))))


def repaired_is_new(spark: SparkSession, input_dir: str) -> DataFrame:
    return L.repaired_audit(_records(spark, input_dir))


SEARCHED = "last_page_id = 'search' and item_type = 'keyword' and item is not null"


def keyword_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per token of each search phrase; a phrase without tokens gives one null keyword."""
    searches = L.chosen_views(_valid(spark, input_dir), F.expr(SEARCHED), ["item", "ts"])
    return search_tokens(searches, spark.read.parquet(table_path(input_dir, "segment_words")))


def search_tokens(searches: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens of search views, Han text split by the word list."""
    split = segment.splitter(words, "item")(searches)
    exploded = split.select(*MESSAGE_ID, "ts", F.posexplode_outer("tokens").alias("pos", "keyword"))
    return exploded.select(*MESSAGE_ID, F.coalesce("pos", F.lit(0)).alias("pos"), "keyword", "ts")


def keyword_window(spark: SparkSession, input_dir: str) -> DataFrame:
    return keyword_summary(keyword_tokens(spark, input_dir))


def keyword_summary(tokens: DataFrame) -> DataFrame:
    return tumbling(tokens, F.col("ts"), ["keyword"], [F.count(F.lit(1)).alias("keyword_count")])


def daily_keyword_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    tokens = keyword_tokens(spark, input_dir)
    return daily(
        tokens, utc_date_of_ms("ts").alias("search_date"), ["keyword"], [F.count(F.lit(1)).alias("keyword_count")]
    )


TRAFFIC_KEYS = ["vc", "ch", "ar", "is_new"]


def traffic_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Visitors, sessions, views and time on page per version, channel, area and new-visitor flag."""
    return traffic_summary(_page_views(spark, input_dir, repair=True))


def traffic_summary(views: DataFrame) -> DataFrame:
    """The traffic windows of page facts with their arrival time."""
    flagged = first_of_day(views, ["mid"], utc_date_of_ms("ts"), "uv")
    measures = flagged.select(
        *TRAFFIC_KEYS,
        "ts",
        "uv",
        F.when(F.col("last_page_id").isNull(), 1).otherwise(0).alias("sv"),
        F.coalesce(F.col("during_time").try_cast("bigint"), F.lit(0)).alias("dur"),
    )
    return tumbling(
        measures,
        F.col("ts"),
        TRAFFIC_KEYS,
        [
            F.sum("uv").cast("bigint").alias("uv_ct"),
            F.sum("sv").cast("bigint").alias("sv_ct"),
            F.count(F.lit(1)).alias("pv_ct"),
            F.sum("dur").cast("bigint").alias("dur_sum"),
        ],
    )


def daily_traffic_by_channel(spark: SparkSession, input_dir: str) -> DataFrame:
    windows = traffic_window(spark, input_dir)
    return daily(
        windows,
        F.to_date("cur_date").alias("visit_date"),
        TRAFFIC_KEYS,
        [F.sum(c).cast("bigint").alias(c) for c in ("uv_ct", "sv_ct", "pv_ct", "dur_sum")],
    )


HOME_OR_DETAIL = "page_id in ('home', 'good_detail')"


def home_detail_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily first visitors of the home page and of product detail pages, per 10-second window."""
    return home_detail_summary(L.chosen_views(_valid(spark, input_dir), F.expr(HOME_OR_DETAIL), ["arrival_time", "mid", "page_id", "ts"]))


def home_detail_summary(views: DataFrame) -> DataFrame:
    flagged = first_of_day(views, ["mid", "page_id"], utc_date_of_ms("ts"), "uv")
    counted = flagged.filter(F.col("uv") == 1)
    return tumbling(
        counted,
        F.col("ts"),
        [],
        [
            F.sum(F.when(F.col("page_id") == "home", 1).otherwise(0)).cast("bigint").alias("home_uv_ct"),
            F.sum(F.when(F.col("page_id") == "good_detail", 1).otherwise(0)).cast("bigint").alias("good_detail_uv_ct"),
        ],
    )


def _logins(views: DataFrame) -> DataFrame:
    rows = views.filter(F.col("uid").isNotNull()).select(
        *MESSAGE_ID, "arrival_time", "uid", "ts", utc_date_of_ms("ts").alias("login_date")
    )
    return login_flags(rows)


def _signed_in(spark: SparkSession, input_dir: str, keep: Column | None = None) -> DataFrame:
    """Page views of signed-in users, of those that meet ``keep``."""
    signed_in = F.col("uid").isNotNull()
    return L.chosen_views(
        _valid(spark, input_dir), signed_in if keep is None else signed_in & keep, ["arrival_time", "uid", "ts"]
    )


def user_daily_logins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each signed-in user's first login of every day, flagged when returning after over a week."""
    kept = _logins(_signed_in(spark, input_dir))
    return kept.select(*MESSAGE_ID, "uid", "login_date", "ts", "back")


def _login_summary(kept: DataFrame) -> DataFrame:
    return tumbling(
        kept,
        F.col("ts"),
        [],
        [F.sum("back").cast("bigint").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")],
    )


def login_window(spark: SparkSession, input_dir: str) -> DataFrame:
    return login_summary(_signed_in(spark, input_dir))


def login_summary(views: DataFrame) -> DataFrame:
    """The login windows of page facts with their arrival time."""
    return _login_summary(_logins(views))


def login_window_entry_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Login summary over entry views only: session starts or views coming from the login page."""
    entry = F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")
    return _login_summary(_logins(_signed_in(spark, input_dir, entry)))


def daily_unique_visitors_approx(spark: SparkSession, input_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct devices per UTC day and channel.

    HLL sketches are built per partition and merged (no device list is shuffled). With
    ``lg_config_k = 14`` the relative standard error is about 0.8%, and small groups are counted from
    the sketch's exact coupon list. Copies of a message do not change a distinct count, so the
    records are not de-duplicated first.
    """
    valid = _valid(spark, input_dir).filter(F.col("start").isNull())
    views = valid.select(F.col("common")["mid"].alias("mid"), F.col("common")["ch"].alias("ch"), "ts")
    return views.groupBy(utc_date_of_ms("ts").alias("visit_date"), "ch").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k)).alias("visitors")
    )


def stream_inputs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Per streaming log summary, its input rows with ``arrival_time`` and ``event_ms``."""
    views = _page_views(spark, input_dir, repair=False)
    searches = views.filter(
        (F.col("last_page_id") == "search") & (F.col("item_type") == "keyword") & F.col("item").isNotNull()
    )
    logins = _logins(views)
    return {
        "keyword_window_stream": searches.select("arrival_time", F.col("ts").alias("event_ms")),
        "traffic_window_stream": views.select("arrival_time", F.col("ts").alias("event_ms")),
        "home_detail_window_stream": views.filter(F.col("page_id").isin("home", "good_detail")).select(
            "arrival_time", F.col("ts").alias("event_ms")
        ),
        "login_window_stream": logins.select("arrival_time", F.col("ts").alias("event_ms")),
    }


def session_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per app session (device and ``sid``): span, page views, time on page, entry and exit
    pages, searches, and the signed-in user.

    Pages are ordered by event time, then arrival. Every measure is a partial aggregation, so a
    long crawler session is combined per partition before the shuffle.
    """
    views = _page_views(spark, input_dir, repair=False)
    order = F.struct("ts", "arrival_time", *MESSAGE_ID)
    return views.groupBy("mid", "sid").agg(
        F.max_by("uid", F.when(F.col("uid").isNotNull(), order)).alias("uid"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("page_views"),
        F.sum(F.coalesce(F.col("during_time").try_cast("bigint"), F.lit(0))).cast("bigint").alias("time_on_page"),
        F.min_by("page_id", order).alias("entry_page"),
        F.max_by("page_id", order).alias("exit_page"),
        F.sum(F.when(F.col("last_page_id") == "search", 1).otherwise(0)).cast("bigint").alias("searches"),
    )

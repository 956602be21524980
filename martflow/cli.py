"""Command-line entry points.

Batch: run one job over an input folder of landed tables and write its result::

    python -m martflow.cli batch traffic_window --input /data/landed --output /data/out/traffic

Stream: run a job continuously over a landing folder (or a Kafka topic) with a checkpoint; restart
the same command to resume::

    python -m martflow.cli stream traffic_window --log '/data/landing/app_log/*.parquet' \\
        --input /data/landed --output /data/out/traffic --checkpoint /data/ckpt/traffic

Outputs are never overwritten: a batch run refuses an existing output folder. Only warehouse_build goes on with
one, and replaces its tables.
"""

from __future__ import annotations

import argparse
import sys

from martflow.plans import behaviour_jobs, conversion_jobs, log_jobs, messages, report_jobs, stream_audit, trade_jobs
from martflow.plans.warehouse import build_warehouse
from martflow.session import build_session

# Result layout per job: summaries by day, routed rows by target topic, dimensions by table.
PARTITIONS = {
    "keyword_window": ["cur_date"], "traffic_window": ["cur_date"], "home_detail_window": ["cur_date"],
    "login_window": ["cur_date"], "login_window_entry_only": ["cur_date"], "register_window": ["cur_date"],
    "cart_user_window": ["cur_date"], "sku_order_window": ["cur_date"], "province_order_window": ["cur_date"],
    "base_db_route": ["sink_table"], "topic_messages": ["topic"], "dim_sync": ["sink_table"], "dim_sync_null_overwrite": ["sink_table"],
}

BATCH_JOBS = {
    name: getattr(module, name)
    for module, names in [
        (log_jobs, [
            "log_rejects", "base_log_split", "start_log_facts", "error_log_facts", "display_facts", "action_facts",
            "device_first_visit", "repaired_is_new", "keyword_tokens", "keyword_window", "daily_keyword_counts",
            "traffic_window", "daily_traffic_by_channel", "home_detail_window", "user_daily_logins", "login_window",
            "login_window_entry_only", "daily_unique_visitors_approx", "session_summary",
        ]),
        (trade_jobs, [
            "parsed_changes", "change_rejects", "current_dim_rules", "current_fact_rules", "dim_sync",
            "dim_sync_null_overwrite", "dim_table_lifecycle", "dim_history", "sku_dimension_wide", "base_db_route", "comment_facts",
            "cart_add_facts", "successful_payments", "order_detail_facts", "order_detail_amount_deltas",
            "payment_success_facts", "payment_success_swapped_bounds", "daily_cart_users", "cart_user_window",
            "register_window", "sku_order_window", "daily_sku_orders", "province_order_window",
            "daily_province_orders",
        ]),
        (conversion_jobs, ["session_conversion", "payment_delay_daily", "cart_to_order_conversion"]),
        (report_jobs, [
            "new_device_retention", "promotion_results", "bought_together", "order_reconciliation", "order_status_timeline",
            "daily_business_report",
        ]),
        (behaviour_jobs, ["display_open_rates", "automated_devices", "user_profiles"]),
        (messages, ["topic_messages"]),
        (stream_audit, ["late_row_counts"]),
    ]
    for name in names
}


def run_batch(spark, job: str, input_dir: str, output: str, fmt: str = "parquet") -> None:
    if job == "warehouse_build":
        build_warehouse(spark, input_dir, output).show(50, truncate=False)
        return
    if job == "log_split_all":
        for sub, rows in log_jobs.log_split(spark, input_dir).items():
            rows.write.format(fmt).save(f"{output.rstrip('/')}/{sub}")
        return
    df = BATCH_JOBS[job](spark, input_dir)
    writer = df.write.format(fmt)
    if job in PARTITIONS:
        writer = writer.partitionBy(*PARTITIONS[job])
    writer.save(output)


def run_stream(spark, job: str, args) -> None:
    from martflow.operators import dimensions as D
    from martflow.operators.routing import route_fact_changes
    from martflow.operators.trade_facts import CART_COLUMNS, cart_additions, comments
    from martflow.sources import rules as R
    from martflow.sources.change_feed import change_rejects, parse_changes, shop_changes
    from martflow.sources.topics import table_path
    from martflow.streaming import summaries
    from martflow.streaming.dimension_store import dimension_table, fold_batch
    from martflow.streaming.log_split import LogSplitStream
    from martflow.streaming.orders import OrderStream
    from martflow.streaming.sources import kafka_topic_stream, landed_topic_stream
    from martflow.streaming.tables import FactStream, run_stream
    from martflow.streaming.unpaid_orders import UnpaidOrders

    def topic(path: str | None, kafka_topic: str | None):
        if args.kafka_servers and kafka_topic:
            return kafka_topic_stream(spark, args.kafka_servers, kafka_topic)
        if not path:
            raise SystemExit("give the landing folder of the input topic")
        return landed_topic_stream(spark, path, args.max_files_per_trigger)

    def dimensions():
        """Dimension rows as another stream keeps them, or folded from the landed feed."""
        return dimension_table(spark, args.dimensions).current() if args.dimensions else D.dim_sync(spark, args.input)

    def summary(found: summaries.Summary):
        return summaries.SummaryStream(spark, args.output, found).add

    def facts(of_changes):
        return FactStream(spark, args.output, lambda raw: of_changes(parse_changes(raw))).add

    def synced(null_overwrites: bool):
        store = dimension_table(spark, args.output)
        return lambda batch, batch_id: fold_batch(store, batch, batch_id, args.input, null_overwrites)

    def fact_rules():
        return R.fact_rule_versions(spark, args.input)

    words = table_path(args.input, "segment_words")
    of_log = {
        "log_split_all": lambda: LogSplitStream(spark, args.output).add,
        "keyword_window": lambda: summary(summaries.keywords(spark.read.parquet(words))),
        "traffic_window": lambda: summary(summaries.traffic()),
        "home_detail_window": lambda: summary(summaries.home_and_detail_visitors()),
        "login_window": lambda: summary(summaries.logins()),
        "login_window_entry_only": lambda: summary(summaries.logins(entry_only=True)),
    }
    of_changes = {
        "register_window": lambda: summary(summaries.registrations(fact_rules)),
        "cart_user_window": lambda: summary(summaries.cart_users()),
        "cart_add_facts": lambda: facts(lambda c: cart_additions(shop_changes(c), dedupe=False).select(*CART_COLUMNS)),
        "comment_facts": lambda: facts(lambda c: comments(shop_changes(c), D.dictionary(dimensions()), dedupe=False)),
        "base_db_route": lambda: facts(lambda c: route_fact_changes(c, fact_rules(), dedupe=False)),
        "change_rejects": lambda: FactStream(spark, args.output, lambda raw: change_rejects(raw, dedupe=False)).add,
        "orders_and_sales": lambda: OrderStream(spark, args.output).add,
        "unpaid_order_alerts": lambda: UnpaidOrders(spark, args.output).add,
        "dim_sync": lambda: synced(False),
        "dim_sync_null_overwrite": lambda: synced(True),
    }
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    if job in of_log:
        query = run_stream(topic(args.log, args.log_topic), of_log[job](), args.checkpoint, trigger)
    elif job in of_changes:
        query = run_stream(topic(args.changes, args.changes_topic), of_changes[job](), args.checkpoint, trigger)
    else:
        known = sorted([*of_log, *of_changes])
        raise SystemExit(f"no streaming form of {job}; streaming jobs: {', '.join(known)}")
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="martflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    b = sub.add_parser("batch", help="run a job over landed tables")
    b.add_argument("job", help="job name, log_split_all for the five log facts and rejects, or warehouse_build for all tables")
    b.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    b.add_argument("--output", required=True, help="result folder (must not exist)")
    b.add_argument("--format", default="parquet")
    b.add_argument("--master", default=None)
    s = sub.add_parser("stream", help="run a job as a checkpointed stream")
    s.add_argument("job")
    s.add_argument("--input", required=True, help="folder of static tables: rules, word list, initial load")
    s.add_argument("--dimensions", help="folder kept by a dim_sync stream, to look names up")
    s.add_argument("--log", help="landing folder or glob of the behaviour-log topic")
    s.add_argument("--changes", help="landing folder or glob of the change topic")
    s.add_argument("--kafka-servers", help="read topics from Kafka instead of landing folders")
    s.add_argument("--log-topic")
    s.add_argument("--changes-topic")
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger-seconds", type=int, default=5)
    s.add_argument("--max-files-per-trigger", type=int, default=1)
    s.add_argument("--once", action="store_true", help="process what has landed, then stop")
    s.add_argument("--master", default=None)
    args = p.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(BATCH_JOBS)))
        return
    spark = build_session(args.master, f"martflow-{args.job}")
    if args.command == "batch":
        run_batch(spark, args.job, args.input, args.output, args.format)
    else:
        run_stream(spark, args.job, args)


if __name__ == "__main__":
    main(sys.argv[1:])

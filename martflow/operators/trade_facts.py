"""Trade facts from the change feed: cart additions, comments, order lines, payments, amount deltas.

Cells are read from the change's ``data`` (row after the change) and ``old`` (prior values of changed
columns). Money is ``decimal(16,2)`` and counts are ``bigint``, read from text; unreadable values are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.numbers import MONEY, TOTAL, count, money
from martflow.operators.ordering import latest_by_key
from martflow.sources.change_feed import table_changes
from martflow.sources.topics import MESSAGE_ID, arrival_order, one_per_message

PAID = "1602"


def cells(names: list[str], source: str = "data") -> list[Column]:
    return [F.col(source)[n].alias(n) for n in names]


CART_TEXT = ["id", "user_id", "sku_id"]
CART_TAIL = ["sku_name", "is_checked", "create_time", "operate_time", "is_ordered", "order_time", "source_type", "source_id"]


def cart_additions(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """New cart rows, and updates that raise the quantity, with the increase as ``sku_num``.

    Keeps ``arrival_time`` for ordering by later steps.
    """
    cart = table_changes(changes, "cart_info", ("insert", "update"))
    new_num = count(F.col("data")["sku_num"])
    old_num = count(F.col("old")["sku_num"])
    is_insert = F.col("type") == "insert"
    raised = (F.col("type") == "update") & F.col("old")["sku_num"].isNotNull() & (new_num > old_num)
    kept = cart.filter(is_insert | F.coalesce(raised, F.lit(False)))
    once = one_per_message if dedupe else (lambda d: d)
    return once(
        kept.select(
            *MESSAGE_ID,
            "arrival_time",
            *cells(CART_TEXT),
            money(F.col("data")["cart_price"]).alias("cart_price"),
            F.when(is_insert, new_num).otherwise(new_num - old_num).alias("sku_num"),
            *cells(CART_TAIL),
            "ts",
        )
    )


CART_COLUMNS = [*MESSAGE_ID, *CART_TEXT, "cart_price", "sku_num", *CART_TAIL, "ts"]

COMMENT_COLUMNS = ["id", "user_id", "nick_name", "sku_id", "spu_id", "order_id"]


def comments(changes: DataFrame, dic: DataFrame, dedupe: bool = True) -> DataFrame:
    """Inserted comments with the appraisal code resolved; unknown or null codes drop the comment."""
    once = one_per_message if dedupe else (lambda d: d)
    rows = once(
        table_changes(changes, "comment_info", ("insert",)).select(
            *MESSAGE_ID,
            *cells(COMMENT_COLUMNS),
            F.col("data")["appraise"].alias("appraise_code"),
            *cells(["comment_txt", "create_time", "operate_time"]),
            "ts",
        )
    )
    named = rows.join(dic.withColumnRenamed("dic_code", "appraise_code").withColumnRenamed("dic_name", "appraise_name"),
                      "appraise_code", "inner")
    return named.select(
        *MESSAGE_ID, *COMMENT_COLUMNS, "appraise_code", "appraise_name", "comment_txt", "create_time", "operate_time", "ts"
    )


PAYMENT_COLUMNS = [*MESSAGE_ID, "id", "order_id", "user_id", "payment_type", "total_amount", "callback_time", "ts"]


def successful_payments(changes: DataFrame, keep_arrival: bool = False, dedupe: bool = True) -> DataFrame:
    """Payment updates that change the status to paid."""
    pay = table_changes(changes, "payment_info", ("update",)).filter(
        F.col("old")["payment_status"].isNotNull() & (F.col("data")["payment_status"] == PAID)
    )
    once = one_per_message if dedupe else (lambda d: d)
    return once(
        pay.select(
            *MESSAGE_ID,
            *(["arrival_time"] if keep_arrival else []),
            *cells(["id", "order_id", "user_id", "payment_type"]),
            money(F.col("data")["total_amount"]).alias("total_amount"),
            F.col("data")["callback_time"].alias("callback_time"),
            "ts",
        )
    )


DETAIL_AMOUNTS = ["split_total_amount", "split_activity_amount", "split_coupon_amount"]
ORDER_DETAIL_COLUMNS = [
    "id", "order_id", "sku_id", "user_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
    "sku_name", "order_price", "sku_num", "create_time", *DETAIL_AMOUNTS, "ts",
]


def _detail_rows(inserts: DataFrame) -> DataFrame:
    return table_changes(inserts, "order_detail").select(
        *MESSAGE_ID,
        "arrival_time",
        *cells(["id", "order_id", "sku_id", "sku_name"]),
        money(F.col("data")["order_price"]).alias("order_price"),
        count(F.col("data")["sku_num"]).alias("sku_num"),
        F.col("data")["create_time"].alias("create_time"),
        *[money(F.col("data")[a]).alias(a) for a in DETAIL_AMOUNTS],
        "ts",
    )


def order_detail_versions(changes: DataFrame) -> DataFrame:
    """Every order-line insert joined to its order header and promotions.

    Header and promotions are reduced to their latest insert per key first (aggregations with
    partial combine), so each line version meets at most one row of each.
    """
    inserts = changes.filter(F.col("type") == "insert")
    order = arrival_order()
    detail = one_per_message(_detail_rows(inserts))
    header_rows = table_changes(inserts, "order_info").select(
        "arrival_time", *MESSAGE_ID, F.col("data")["id"].alias("order_id"),
        *cells(["user_id", "province_id"]),
    ).filter(F.col("order_id").isNotNull())
    header = latest_by_key(header_rows, ["order_id"], order, ["user_id", "province_id"])
    act_rows = table_changes(inserts, "order_detail_activity").select(
        "arrival_time", *MESSAGE_ID, F.col("data")["order_detail_id"].alias("id"),
        *cells(["activity_id", "activity_rule_id"]),
    ).filter(F.col("id").isNotNull())
    activity = latest_by_key(act_rows, ["id"], order, ["activity_id", "activity_rule_id"])
    cou_rows = table_changes(inserts, "order_detail_coupon").select(
        "arrival_time", *MESSAGE_ID, F.col("data")["order_detail_id"].alias("id"), *cells(["coupon_id"])
    ).filter(F.col("id").isNotNull())
    coupon = latest_by_key(cou_rows, ["id"], order, ["coupon_id"])
    return (
        detail.join(header, "order_id", "inner")
        .join(activity, "id", "left")
        .join(coupon, "id", "left")
    )


def order_lines_near(changes: DataFrame, seconds: int) -> DataFrame:
    """Latest order lines of ``changes`` (one row per message), each joined only to headers and promotions whose
    change time is at most ``seconds`` away. ``version`` tells which of two rows of a line is the later one."""
    inserts = changes.filter(F.col("type") == "insert")
    lines = _detail_rows(inserts).withColumn("version", F.array(arrival_order()))
    sides = [
        ("order_info", "id", "order_id", ["user_id", "province_id"], "inner"),
        ("order_detail_activity", "order_detail_id", "id", ["activity_id", "activity_rule_id"], "left"),
        ("order_detail_coupon", "order_detail_id", "id", ["coupon_id"], "left"),
    ]
    for table, side_key, line_key, fields, how in sides:
        side = table_changes(inserts, table).select(
            F.col("data")[side_key].alias(line_key), F.col("ts").alias("_ts"), arrival_order().alias("_order"), *cells(fields)
        )
        near = lines.select(*MESSAGE_ID, line_key, "ts").join(side, line_key).filter(F.abs(F.col("ts") - F.col("_ts")) <= seconds)
        last = near.groupBy(*MESSAGE_ID).agg(F.max_by(F.struct(*fields, "_order"), "_order").alias("_side"))
        lines = lines.join(last, MESSAGE_ID, how).select(
            *[c for c in lines.columns if c != "version"], *[F.col("_side")[f].alias(f) for f in fields],
            F.concat("version", F.array("_side._order")).alias("version"),
        )
    return lines.groupBy("id").agg(F.max_by(F.struct(*ORDER_DETAIL_COLUMNS, "version"), "version").alias("r")).select("r.*")


def latest_order_details(versions: DataFrame) -> DataFrame:
    """One row per order line, from its latest version in arrival order."""
    return latest_by_key(versions, ["id"], arrival_order(), ORDER_DETAIL_COLUMNS)


def amount_deltas(versions: DataFrame) -> DataFrame:
    """Per version of an order line, its four amounts minus the previous version's.

    Order lines have few versions each, so a window keyed by line id is balanced.
    """
    zero = F.lit(0).cast(MONEY)
    amounts = {
        "original_delta": (F.coalesce("order_price", zero) * F.coalesce("sku_num", F.lit(0))).cast(TOTAL),
        "activity_delta": F.coalesce("split_activity_amount", zero).cast(TOTAL),
        "coupon_delta": F.coalesce("split_coupon_amount", zero).cast(TOTAL),
        "total_delta": F.coalesce("split_total_amount", zero).cast(TOTAL),
    }
    w = Window.partitionBy("id").orderBy(arrival_order())
    df = versions.select(*MESSAGE_ID, "arrival_time", "id", "sku_id", "order_id", "province_id", "ts",
                         *[v.alias(k) for k, v in amounts.items()])
    for k in amounts:
        df = df.withColumn(k, (F.col(k) - F.coalesce(F.lag(k).over(w), F.lit(0).cast(TOTAL))).cast(TOTAL))
    return df.drop("arrival_time")


PAID_DETAIL_COLUMNS = [
    "id", "order_id", "sku_id", "user_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
    "sku_name", "order_price", "sku_num", *DETAIL_AMOUNTS, "payment_type_code", "payment_type_name",
    "payment_time", "ts",
]


def matched_payments(details: DataFrame, payments: DataFrame, lower_s: int = -900, upper_s: int = 5) -> DataFrame:
    """Order lines with the latest successful payment of their order, in arrival order, whose time lies within
    ``[detail.ts + lower_s, detail.ts + upper_s]``; ``paid_order`` is the payment's place in that order."""
    d = details.select(*[F.col(c).alias(f"d_{c}") for c in ORDER_DETAIL_COLUMNS])
    p = payments.select(
        F.struct("arrival_time", *MESSAGE_ID).alias("p_ord"),
        F.col("order_id").alias("p_order_id"),
        F.col("user_id").alias("p_user_id"),
        F.col("payment_type").alias("payment_type_code"),
        F.col("callback_time").alias("payment_time"),
        F.col("ts").alias("p_ts"),
    )
    cond = (
        (F.col("d_order_id") == F.col("p_order_id"))
        & (F.col("p_ts") >= F.col("d_ts") + F.lit(lower_s))
        & (F.col("p_ts") <= F.col("d_ts") + F.lit(upper_s))
    )
    matched = d.join(p, cond, "inner")
    best = matched.groupBy("d_id").agg(F.max_by(F.struct(*matched.columns), "p_ord").alias("m")).select("m.*")
    out = {c: F.col(f"d_{c}") for c in ORDER_DETAIL_COLUMNS} | {"user_id": F.col("p_user_id"), "ts": F.col("p_ts")}
    named = [c for c in PAID_DETAIL_COLUMNS if c != "payment_type_name"]
    return best.select(*[out.get(c, F.col(c)).alias(c) for c in named], F.col("p_ord").alias("paid_order"))


def with_payment_type_names(paid: DataFrame, dic: DataFrame) -> DataFrame:
    names = dic.select(F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name"))
    return paid.join(names, "payment_type_code", "left").select(*PAID_DETAIL_COLUMNS)


def paid_order_details(
    details: DataFrame, payments: DataFrame, dic: DataFrame, lower_s: int = -900, upper_s: int = 5
) -> DataFrame:
    """Paid order lines (``matched_payments``) with the names of their payment types."""
    return with_payment_type_names(matched_payments(details, payments, lower_s, upper_s), dic)

"""Reference SQL (DuckDB dialect) for the reports, used to test them. Each is stated over the facts' own SQL."""

from martflow.plans import log_sql, trade_sql

YEARS = "BETWEEN -62135596800 AND 253402300799"
PAGES = f"pages AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM ({log_sql.BASE_LOG_SPLIT_SQL}) WHERE ts // 1000 {YEARS})"
LINES = f"lines AS ({trade_sql.ORDER_DETAIL_FACTS_SQL})"

NEW_DEVICE_RETENTION_SQL = f"""
WITH {PAGES}, cohort AS (
    SELECT mid, min(day) AS cohort_date FROM pages WHERE is_new = '1' GROUP BY mid
), seen AS (
    SELECT DISTINCT c.mid, c.cohort_date, p.day FROM cohort c JOIN pages p ON p.mid = c.mid AND p.day >= c.cohort_date
)
SELECT s.cohort_date, CAST(day - s.cohort_date AS INT) AS day_number, any_value(n.devices) AS cohort_devices,
    count(*) AS active_devices, count(*) / any_value(n.devices) AS retention_rate
FROM seen s JOIN (SELECT cohort_date, count(*) AS devices FROM cohort GROUP BY cohort_date) n ON n.cohort_date = s.cohort_date
GROUP BY s.cohort_date, day
"""

PROMOTION_RESULTS_SQL = f"""
WITH {LINES}, dims AS ({trade_sql.DIM_SYNC_SQL}), used AS (
    SELECT 'activity' AS promotion_type, activity_id AS promotion_id, split_activity_amount AS reduced, * FROM lines
    UNION ALL SELECT 'coupon', coupon_id, split_coupon_amount, * FROM lines
)
SELECT promotion_type, promotion_id,
    (SELECT max(d.attrs[promotion_type || '_name']) FROM dims d
     WHERE d.sink_table = 'dim_' || promotion_type || '_info' AND d.row_key = promotion_id) AS promotion_name,
    count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count,
    sum(coalesce(order_price, 0) * coalesce(sku_num, 0)) AS original_amount,
    sum(coalesce(reduced, 0)) AS reduce_amount, sum(coalesce(split_total_amount, 0)) AS order_amount
FROM used WHERE promotion_id IS NOT NULL GROUP BY promotion_type, promotion_id
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {LINES}, items AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
held AS (SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id)
SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS order_count, count(*) / any_value(x.n) AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (any_value(x.n) * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
JOIN held x ON x.sku_id = a.sku_id JOIN held y ON y.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id
"""

LAST_PAYMENTS = f"""last_payments AS (
    SELECT order_id, user_id, total_amount, ts FROM ({trade_sql.SUCCESSFUL_PAYMENTS_SQL}) p
    JOIN (SELECT DISTINCT topic_partition, topic_offset, arrival_time FROM db_changes) USING (topic_partition, topic_offset)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC) = 1
)"""

ORDER_RECONCILIATION_SQL = trade_sql.CHANGES + f""", {LAST_PAYMENTS}, rows AS (
    SELECT *, json_extract_string(data, '$.id') AS id FROM shop WHERE type = 'insert' AND json_extract_string(data, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY ord DESC) = 1
), headers AS (
    SELECT id AS order_id, coalesce(TRY_CAST(json_extract_string(data, '$.total_amount') AS DECIMAL(16,2)), 0) AS header_amount
    FROM rows WHERE table_name = 'order_info'
), lines AS (
    SELECT json_extract_string(data, '$.order_id') AS order_id,
        sum(coalesce(TRY_CAST(json_extract_string(data, '$.split_total_amount') AS DECIMAL(16,2)), 0)) AS line_amount
    FROM rows WHERE table_name = 'order_detail' AND json_extract_string(data, '$.order_id') IS NOT NULL GROUP BY 1
), orders AS (
    SELECT order_id, header_amount, line_amount, CASE WHEN p.order_id IS NOT NULL THEN coalesce(total_amount, 0) END AS paid_amount
    FROM headers FULL JOIN lines USING (order_id) FULL JOIN last_payments p USING (order_id)
)
SELECT order_id, 'no_header' AS issue, header_amount, line_amount, paid_amount FROM orders WHERE header_amount IS NULL
UNION ALL SELECT order_id, 'no_lines', header_amount, line_amount, paid_amount FROM orders WHERE line_amount IS NULL
UNION ALL SELECT order_id, 'line_amount', header_amount, line_amount, paid_amount FROM orders WHERE line_amount <> header_amount
UNION ALL SELECT order_id, 'paid_amount', header_amount, line_amount, paid_amount FROM orders WHERE paid_amount <> header_amount
"""

DAILY_BUSINESS_REPORT_SQL = f"""
WITH {PAGES}, {LINES}, {LAST_PAYMENTS}, registered AS ({trade_sql.REGISTER_WINDOW_SQL}), carts AS ({trade_sql.CART_ADD_FACTS_SQL}),
dated AS (
    SELECT day AS report_date, 'v' AS part, mid, is_new, uid, NULL::VARCHAR AS order_id, 0 AS amount, 0 AS n FROM pages
    UNION ALL SELECT CAST(cur_date AS DATE), 'r', NULL, NULL, NULL, NULL, 0, register_ct FROM registered
    UNION ALL SELECT CAST(make_timestamp(ts * 1000000) AS DATE), 'c', NULL, NULL, user_id, NULL, 0, 0 FROM carts WHERE ts {YEARS}
    UNION ALL SELECT CAST(make_timestamp(ts * 1000000) AS DATE), 'o', NULL, NULL, user_id, order_id, split_total_amount, 0 FROM lines WHERE ts {YEARS}
    UNION ALL SELECT CAST(make_timestamp(ts * 1000000) AS DATE), 'p', NULL, NULL, NULL, order_id, total_amount, 0 FROM last_payments WHERE ts {YEARS}
)
SELECT report_date, count(*) FILTER (part = 'v') AS page_views, count(DISTINCT mid) AS visitors,
    count(DISTINCT mid) FILTER (is_new = '1') AS new_visitors, count(DISTINCT uid) FILTER (part = 'v') AS signed_in_users,
    CAST(sum(n) AS BIGINT) AS registrations, count(DISTINCT uid) FILTER (part = 'c') AS cart_users,
    count(DISTINCT order_id) FILTER (part = 'o') AS orders, count(DISTINCT uid) FILTER (part = 'o') AS buyers,
    coalesce(sum(amount) FILTER (part = 'o'), 0) AS order_amount, count(*) FILTER (part = 'p') AS paid_orders,
    coalesce(sum(amount) FILTER (part = 'p'), 0) AS paid_amount
FROM dated GROUP BY report_date
"""

ORDER_STATUS_TIMELINE_SQL = trade_sql.CHANGES + trade_sql.DIMS_BODY + r"""
, seen AS (
    SELECT json_extract_string(data, '$.id') AS order_id, json_extract_string(data, '$.order_status') AS order_status, ts AS reached, NULL AS logged
    FROM shop WHERE table_name = 'order_info' AND type <> 'delete'
    UNION ALL SELECT json_extract_string(data, '$.order_id'), json_extract_string(data, '$.order_status'), NULL, ts
    FROM shop WHERE table_name = 'order_status_log' AND type = 'insert'
), times AS (
    SELECT order_id, order_status, min(reached) AS reached_ts, min(logged) AS logged_ts
    FROM seen WHERE order_id IS NOT NULL AND order_status IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, (SELECT min(u.reached_ts) FROM times u WHERE u.order_id = t.order_id AND u.reached_ts > t.reached_ts) AS next_ts FROM times t
)
SELECT order_id, order_status, dic_name AS status_name, reached_ts, logged_ts, next_ts, next_ts - reached_ts AS seconds_to_next
FROM steps LEFT JOIN dic ON dic_code = order_status
"""

DISPLAY_OPEN_RATES_SQL = f"""
WITH {PAGES}, arrived AS (SELECT DISTINCT topic_partition, topic_offset, arrival_time FROM app_log), shown AS (
    SELECT d.*, p.sid, p.day, a.arrival_time FROM ({log_sql.DISPLAY_FACTS_SQL}) d
    JOIN pages p USING (topic_partition, topic_offset) JOIN arrived a USING (topic_partition, topic_offset)
), opened AS (
    SELECT d.topic_partition, d.topic_offset, d.pos
    FROM pages v JOIN shown d ON d.mid = v.mid AND d.sid = v.sid AND d.item = v.item AND d.item_type = v.item_type AND d.ts < v.ts
    WHERE v.page_id = 'good_detail'
    QUALIFY row_number() OVER (PARTITION BY v.topic_partition, v.topic_offset
        ORDER BY d.ts DESC, d.arrival_time DESC, d.topic_partition DESC, d.topic_offset DESC, d.pos DESC) = 1
)
SELECT day AS display_date, display_type, pos_id, count(*) AS displays, count(o.pos) AS opened, count(o.pos) / count(*) AS open_rate
FROM shown LEFT JOIN (SELECT DISTINCT * FROM opened) o USING (topic_partition, topic_offset, pos)
GROUP BY ALL
"""

USER_PROFILES_SQL = f"""
WITH {LINES}, {LAST_PAYMENTS}, dims AS ({trade_sql.DIM_SYNC_SQL}), sku AS ({trade_sql.SKU_DIMENSION_WIDE_SQL}),
known AS (
    SELECT row_key AS user_id, attrs['user_level'] AS user_level, attrs['gender'] AS gender, attrs['birthday'] AS birthday
    FROM dims WHERE sink_table = 'dim_user_info'
), visits AS (
    SELECT uid AS user_id, count(*) AS page_views, max(ts) AS last_visit_ts FROM ({log_sql.BASE_LOG_SPLIT_SQL}) GROUP BY uid
), carts AS (
    SELECT user_id, count(*) AS cart_additions FROM ({trade_sql.CART_ADD_FACTS_SQL}) GROUP BY user_id
), bought AS (
    SELECT user_id, count(DISTINCT order_id) AS orders, sum(coalesce(split_total_amount, 0)) AS order_amount,
        min(ts) AS first_order_ts, max(ts) AS last_order_ts FROM lines GROUP BY user_id
), tops AS (
    SELECT user_id, category1_id AS top_category1_id FROM lines JOIN sku USING (sku_id) WHERE category1_id IS NOT NULL
    GROUP BY user_id, category1_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(coalesce(split_total_amount, 0)) DESC, category1_id) = 1
), paid AS (
    SELECT user_id, sum(coalesce(total_amount, 0)) AS paid_amount FROM last_payments GROUP BY user_id
), commented AS (
    SELECT user_id, count(*) AS comments FROM ({trade_sql.COMMENT_FACTS_SQL}) GROUP BY user_id
)
SELECT user_id, user_level, gender, birthday, coalesce(page_views, 0) AS page_views, last_visit_ts,
    coalesce(cart_additions, 0) AS cart_additions, coalesce(orders, 0) AS orders, coalesce(order_amount, 0) AS order_amount,
    first_order_ts, last_order_ts, top_category1_id, coalesce(paid_amount, 0) AS paid_amount, coalesce(comments, 0) AS comments
FROM known FULL JOIN visits USING (user_id) FULL JOIN carts USING (user_id) FULL JOIN bought USING (user_id)
LEFT JOIN tops USING (user_id) FULL JOIN paid USING (user_id) FULL JOIN commented USING (user_id)
WHERE user_id IS NOT NULL
"""

"""Reference SQL (DuckDB dialect) for the change-feed jobs, used to test them.

Each constant states what one job returns over the landed tables registered as views under their own
names. Arrival order is ``(arrival_time, topic_partition, topic_offset)``; ``ord`` numbers it.
"""

# Messages once each; valid change envelopes typed; business-database rows; cell readers.
CHANGES = r"""
WITH msg AS (
    SELECT DISTINCT topic_partition, topic_offset, arrival_time, value
    FROM (SELECT * FROM db_bootstrap UNION ALL SELECT * FROM db_changes)
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM msg
), checked AS (
    SELECT *, coalesce(
        j IS NOT NULL AND json_type(j) = 'OBJECT'
        AND json_type(j, '$.database') = 'VARCHAR'
        AND json_type(j, '$.table') = 'VARCHAR'
        AND json_type(j, '$.type') = 'VARCHAR'
        AND (json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
             OR (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')))
        AND json_type(j, '$.data') = 'OBJECT'
        AND (json_type(j, '$.old') IS NULL OR json_type(j, '$.old') IN ('NULL', 'OBJECT')), false) AS valid
    FROM parsed
), ch AS (
    SELECT topic_partition, topic_offset, arrival_time,
        row_number() OVER (ORDER BY arrival_time, topic_partition, topic_offset) AS ord,
        json_extract_string(j, '$.database') AS database,
        json_extract_string(j, '$.table') AS table_name,
        json_extract_string(j, '$.type') AS type,
        CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
        json_extract(j, '$.data') AS data,
        CASE WHEN json_type(j, '$.old') = 'OBJECT' THEN json_extract(j, '$.old') END AS old
    FROM checked WHERE valid
), shop AS (
    SELECT * FROM ch WHERE database = 'shop'
)
"""


def _txt(src: str, key: str) -> str:
    return f"json_extract_string({src}, '$.{key}')"


def _cnt(src: str, key: str) -> str:
    t = _txt(src, key)
    return f"CASE WHEN regexp_full_match(trim({t}), '[+-]?[0-9]+') THEN CAST(trim({t}) AS BIGINT) END"


def _money(src: str, key: str) -> str:
    return f"TRY_CAST({_txt(src, key)} AS DECIMAL(16,2))"


WINDOW_LABELS = r"""
    strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
    strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
    strftime(make_timestamp(w * 1000), '%Y-%m-%d') AS cur_date"""

CHANGE_REJECTS_SQL = CHANGES + r"""
SELECT topic_partition, topic_offset, value FROM checked WHERE NOT valid
"""

CART_BODY = f"""
, cart AS (
    SELECT topic_partition, topic_offset, arrival_time, ord,
        {_txt('data', 'id')} AS id, {_txt('data', 'user_id')} AS user_id, {_txt('data', 'sku_id')} AS sku_id,
        {_money('data', 'cart_price')} AS cart_price,
        CASE WHEN type = 'insert' THEN {_cnt('data', 'sku_num')}
             ELSE {_cnt('data', 'sku_num')} - {_cnt('old', 'sku_num')} END AS sku_num,
        {_txt('data', 'sku_name')} AS sku_name, {_txt('data', 'is_checked')} AS is_checked,
        {_txt('data', 'create_time')} AS create_time, {_txt('data', 'operate_time')} AS operate_time,
        {_txt('data', 'is_ordered')} AS is_ordered, {_txt('data', 'order_time')} AS order_time,
        {_txt('data', 'source_type')} AS source_type, {_txt('data', 'source_id')} AS source_id,
        ts
    FROM shop
    WHERE table_name = 'cart_info'
      AND (type = 'insert'
           OR (type = 'update' AND {_txt('old', 'sku_num')} IS NOT NULL
               AND coalesce({_cnt('data', 'sku_num')} > {_cnt('old', 'sku_num')}, false)))
), first_carts AS (
    SELECT * FROM (
        SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS cart_date,
            lag(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))
                OVER (PARTITION BY user_id ORDER BY ord) AS prev_day
        FROM cart WHERE user_id IS NOT NULL)
    WHERE prev_day IS NULL OR prev_day <> cart_date
)
"""

CART_ADD_FACTS_SQL = CHANGES + CART_BODY + r"""
SELECT topic_partition, topic_offset, id, user_id, sku_id, cart_price, sku_num, sku_name, is_checked,
       create_time, operate_time, is_ordered, order_time, source_type, source_id, ts
FROM cart
"""

DAILY_CART_USERS_SQL = CHANGES + CART_BODY + r"""
SELECT topic_partition, topic_offset, user_id, cart_date, ts FROM first_carts
"""

CART_USER_WINDOW_SQL = CHANGES + CART_BODY + r"""
SELECT """ + WINDOW_LABELS + r""", cart_add_uu_ct
FROM (SELECT ts * 1000 - (ts * 1000) % 10000 AS w, count(*) AS cart_add_uu_ct FROM first_carts GROUP BY ALL)
"""

PAYMENTS_BODY = f"""
, payments AS (
    SELECT topic_partition, topic_offset, ord, {_txt('data', 'id')} AS id, {_txt('data', 'order_id')} AS order_id,
        {_txt('data', 'user_id')} AS user_id, {_txt('data', 'payment_type')} AS payment_type,
        {_money('data', 'total_amount')} AS total_amount, {_txt('data', 'callback_time')} AS callback_time, ts
    FROM shop
    WHERE table_name = 'payment_info' AND type = 'update'
      AND {_txt('old', 'payment_status')} IS NOT NULL AND {_txt('data', 'payment_status')} = '1602'
)
"""

SUCCESSFUL_PAYMENTS_SQL = CHANGES + PAYMENTS_BODY + r"""
SELECT topic_partition, topic_offset, id, order_id, user_id, payment_type, total_amount, callback_time, ts
FROM payments
"""

ORDERS_BODY = f"""
, ins AS (SELECT * FROM shop WHERE type = 'insert')
, det AS (
    SELECT topic_partition, topic_offset, ord, {_txt('data', 'id')} AS id, {_txt('data', 'order_id')} AS order_id,
        {_txt('data', 'sku_id')} AS sku_id, {_txt('data', 'sku_name')} AS sku_name,
        {_money('data', 'order_price')} AS order_price, {_cnt('data', 'sku_num')} AS sku_num,
        {_txt('data', 'create_time')} AS create_time,
        {_money('data', 'split_total_amount')} AS split_total_amount,
        {_money('data', 'split_activity_amount')} AS split_activity_amount,
        {_money('data', 'split_coupon_amount')} AS split_coupon_amount, ts
    FROM ins WHERE table_name = 'order_detail'
), hdr AS (
    SELECT order_id, user_id, province_id FROM (
        SELECT {_txt('data', 'id')} AS order_id, {_txt('data', 'user_id')} AS user_id,
            {_txt('data', 'province_id')} AS province_id,
            row_number() OVER (PARTITION BY {_txt('data', 'id')} ORDER BY ord DESC) AS rn
        FROM ins WHERE table_name = 'order_info' AND {_txt('data', 'id')} IS NOT NULL)
    WHERE rn = 1
), act AS (
    SELECT odid, activity_id, activity_rule_id FROM (
        SELECT {_txt('data', 'order_detail_id')} AS odid, {_txt('data', 'activity_id')} AS activity_id,
            {_txt('data', 'activity_rule_id')} AS activity_rule_id,
            row_number() OVER (PARTITION BY {_txt('data', 'order_detail_id')} ORDER BY ord DESC) AS rn
        FROM ins WHERE table_name = 'order_detail_activity' AND {_txt('data', 'order_detail_id')} IS NOT NULL)
    WHERE rn = 1
), cou AS (
    SELECT odid, coupon_id FROM (
        SELECT {_txt('data', 'order_detail_id')} AS odid, {_txt('data', 'coupon_id')} AS coupon_id,
            row_number() OVER (PARTITION BY {_txt('data', 'order_detail_id')} ORDER BY ord DESC) AS rn
        FROM ins WHERE table_name = 'order_detail_coupon' AND {_txt('data', 'order_detail_id')} IS NOT NULL)
    WHERE rn = 1
), versions AS (
    SELECT det.*, hdr.user_id, hdr.province_id, act.activity_id, act.activity_rule_id, cou.coupon_id
    FROM det JOIN hdr ON det.order_id = hdr.order_id
    LEFT JOIN act ON act.odid = det.id
    LEFT JOIN cou ON cou.odid = det.id
), details AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord DESC) AS rn FROM versions) WHERE rn = 1
)
"""

ORDER_DETAIL_FACTS_SQL = CHANGES + ORDERS_BODY + r"""
SELECT id, order_id, sku_id, user_id, province_id, activity_id, activity_rule_id, coupon_id, sku_name,
       order_price, sku_num, create_time, split_total_amount, split_activity_amount, split_coupon_amount, ts
FROM details
"""

ORDER_DETAIL_AMOUNT_DELTAS_SQL = CHANGES + ORDERS_BODY + r"""
, amounts AS (
    SELECT *,
        CAST(coalesce(order_price, 0) * coalesce(sku_num, 0) AS DECIMAL(38,2)) AS o,
        CAST(coalesce(split_activity_amount, 0) AS DECIMAL(38,2)) AS a,
        CAST(coalesce(split_coupon_amount, 0) AS DECIMAL(38,2)) AS c,
        CAST(coalesce(split_total_amount, 0) AS DECIMAL(38,2)) AS t
    FROM versions
)
SELECT topic_partition, topic_offset, id, sku_id, order_id, province_id, ts,
    o - coalesce(lag(o) OVER w, 0) AS original_delta,
    a - coalesce(lag(a) OVER w, 0) AS activity_delta,
    c - coalesce(lag(c) OVER w, 0) AS coupon_delta,
    t - coalesce(lag(t) OVER w, 0) AS total_delta
FROM amounts
WINDOW w AS (PARTITION BY id ORDER BY ord)
"""

# Rule versions with arrival-time validity; routed dimension changes; cells after resets and deletes.
DIMS_BODY = r"""
, dim_log AS (
    SELECT source_table AS rkey, -1 AS pos, CAST(NULL AS BIGINT) AS ts_ms, false AS removed,
           sink_table, sink_columns, sink_family, sink_row_key, source_table
    FROM dim_rules
    UNION ALL
    SELECT CASE WHEN op = 'd' THEN before.source_table ELSE after.source_table END, binlog_pos, ts_ms, op = 'd',
           CASE WHEN op = 'd' THEN NULL ELSE after.sink_table END,
           CASE WHEN op = 'd' THEN NULL ELSE after.sink_columns END,
           CASE WHEN op = 'd' THEN NULL ELSE after.sink_family END,
           CASE WHEN op = 'd' THEN NULL ELSE after.sink_row_key END,
           CASE WHEN op = 'd' THEN NULL ELSE after.source_table END
    FROM rule_changes WHERE config_table = 'table_process_dim'
), dim_versions AS (
    SELECT *, ts_ms * 1000 AS from_us, lead(ts_ms) OVER (PARTITION BY rkey ORDER BY pos) * 1000 AS to_us,
        NOT removed AND coalesce(list_contains(string_split(sink_columns, ','), sink_row_key), false) AS usable
    FROM dim_log
), resets AS (
    SELECT sink_table, max(ts_ms) * 1000 AS reset_us FROM (
        SELECT CASE WHEN op = 'u' THEN after.sink_table WHEN op = 'd' THEN before.sink_table END AS sink_table, ts_ms
        FROM rule_changes WHERE config_table = 'table_process_dim')
    WHERE sink_table IS NOT NULL GROUP BY ALL
), routed AS (
    SELECT c.ord, c.type, v.sink_table, v.sink_columns, c.data,
           json_extract_string(c.data, '$."' || v.sink_row_key || '"') AS row_key
    FROM shop c JOIN dim_versions v
      ON c.table_name = v.rkey AND v.usable
     AND (v.from_us IS NULL OR epoch_us(c.arrival_time) >= v.from_us)
     AND (v.to_us IS NULL OR epoch_us(c.arrival_time) < v.to_us)
    LEFT JOIN resets r ON r.sink_table = v.sink_table
    WHERE c.type NOT IN ('bootstrap-start', 'bootstrap-complete') AND len(json_keys(c.data)) > 0
      AND (r.reset_us IS NULL OR epoch_us(c.arrival_time) >= r.reset_us)
), live AS (
    SELECT * FROM (
        SELECT *, max(CASE WHEN type = 'delete' THEN ord END) OVER (PARTITION BY sink_table, row_key) AS last_del
        FROM routed WHERE row_key IS NOT NULL)
    WHERE type <> 'delete' AND (last_del IS NULL OR ord > last_del)
), cell_writes AS (
    SELECT sink_table, row_key, ord, k, json_extract_string(data, '$."' || k || '"') AS v
    FROM (SELECT *, unnest(json_keys(data)) AS k FROM live)
    WHERE list_contains(string_split(sink_columns, ','), k)
), dim_rows AS (
    SELECT DISTINCT sink_table, row_key FROM live
), cells_kept AS (
    SELECT sink_table, row_key, k, arg_max(v, ord) AS v FROM cell_writes WHERE v IS NOT NULL GROUP BY ALL
), cells_overwrite AS (
    SELECT * FROM (SELECT sink_table, row_key, k, arg_max_null(v, ord) AS v FROM cell_writes GROUP BY ALL) WHERE v IS NOT NULL
), dic AS (
    SELECT r.row_key AS dic_code, c.v AS dic_name FROM dim_rows r
    LEFT JOIN cells_kept c ON c.sink_table = r.sink_table AND c.row_key = r.row_key AND c.k = 'dic_name'
    WHERE r.sink_table = 'dim_base_dic'
)
"""

DIM_SYNC_SQL = CHANGES + DIMS_BODY + r"""
SELECT sink_table, row_key, map_from_entries(list(struct_pack(k := k, v := v))) AS attrs
FROM cells_kept GROUP BY ALL
"""

DIM_SYNC_NULL_OVERWRITE_SQL = CHANGES + DIMS_BODY + r"""
SELECT sink_table, row_key, map_from_entries(list(struct_pack(k := k, v := v))) AS attrs
FROM cells_overwrite GROUP BY ALL
"""

CURRENT_DIM_RULES_SQL = CHANGES + DIMS_BODY + r"""
SELECT source_table, sink_table, sink_columns, sink_family, sink_row_key,
       coalesce(list_contains(string_split(sink_columns, ','), sink_row_key), false) AS usable
FROM dim_versions WHERE to_us IS NULL AND NOT removed
"""

DIM_TABLE_LIFECYCLE_SQL = CHANGES + DIMS_BODY + r"""
, named AS (
    SELECT sink_table FROM dim_rules
    UNION SELECT before.sink_table FROM rule_changes WHERE config_table = 'table_process_dim'
    UNION SELECT after.sink_table FROM rule_changes WHERE config_table = 'table_process_dim'
)
SELECT n.sink_table,
    n.sink_table IN (SELECT sink_table FROM dim_versions WHERE to_us IS NULL AND NOT removed AND sink_table IS NOT NULL) AS live,
    make_timestamptz(r.reset_us) AS last_reset,
    (SELECT count(*) FROM (SELECT DISTINCT sink_table, row_key FROM cells_kept) x WHERE x.sink_table = n.sink_table) AS row_count
FROM named n LEFT JOIN resets r USING (sink_table)
WHERE n.sink_table IS NOT NULL
"""

COMMENT_FACTS_SQL = CHANGES + DIMS_BODY + f"""
SELECT topic_partition, topic_offset, {_txt('data', 'id')} AS id, {_txt('data', 'user_id')} AS user_id,
    {_txt('data', 'nick_name')} AS nick_name, {_txt('data', 'sku_id')} AS sku_id, {_txt('data', 'spu_id')} AS spu_id,
    {_txt('data', 'order_id')} AS order_id, {_txt('data', 'appraise')} AS appraise_code, dic.dic_name AS appraise_name,
    {_txt('data', 'comment_txt')} AS comment_txt, {_txt('data', 'create_time')} AS create_time,
    {_txt('data', 'operate_time')} AS operate_time, ts
FROM shop JOIN dic ON dic.dic_code = {_txt('data', 'appraise')}
WHERE table_name = 'comment_info' AND type = 'insert'
"""


def _paid_sql(lower_s: int, upper_s: int) -> str:
    return CHANGES + ORDERS_BODY + PAYMENTS_BODY + DIMS_BODY + f"""
, matched AS (
    SELECT d.*, p.user_id AS p_user_id, p.payment_type AS payment_type_code, p.callback_time AS payment_time,
        p.ts AS p_ts, row_number() OVER (PARTITION BY d.id ORDER BY p.ord DESC) AS rn
    FROM details d JOIN payments p
      ON p.order_id = d.order_id AND p.ts >= d.ts + ({lower_s}) AND p.ts <= d.ts + ({upper_s})
)
SELECT m.id, m.order_id, m.sku_id, m.p_user_id AS user_id, m.province_id, m.activity_id, m.activity_rule_id,
    m.coupon_id, m.sku_name, m.order_price, m.sku_num, m.split_total_amount, m.split_activity_amount,
    m.split_coupon_amount, m.payment_type_code, dic.dic_name AS payment_type_name, m.payment_time, m.p_ts AS ts
FROM matched m LEFT JOIN dic ON dic.dic_code = m.payment_type_code
WHERE m.rn = 1
"""


PAYMENT_SUCCESS_FACTS_SQL = _paid_sql(-900, 5)
PAYMENT_SUCCESS_SWAPPED_BOUNDS_SQL = _paid_sql(-5, 900)

SKU_WIDE_BODY = r"""
, cell AS (SELECT * FROM cells_kept)
, sku AS (
    SELECT r.row_key AS sku_id,
        (SELECT v FROM cell WHERE sink_table = r.sink_table AND row_key = r.row_key AND k = 'sku_name') AS sku_name,
        (SELECT v FROM cell WHERE sink_table = r.sink_table AND row_key = r.row_key AND k = 'spu_id') AS spu_id,
        (SELECT v FROM cell WHERE sink_table = r.sink_table AND row_key = r.row_key AND k = 'tm_id') AS trademark_id,
        (SELECT v FROM cell WHERE sink_table = r.sink_table AND row_key = r.row_key AND k = 'category3_id') AS category3_id
    FROM dim_rows r WHERE r.sink_table = 'dim_sku_info'
), named_cell AS (
    SELECT r.sink_table, r.row_key, c.k, c.v FROM dim_rows r
    LEFT JOIN cell c ON c.sink_table = r.sink_table AND c.row_key = r.row_key
), wide AS (
    SELECT s.sku_id, s.sku_name, s.spu_id, spu.v AS spu_name, s.trademark_id, tm.v AS trademark_name,
        s.category3_id, c3n.v AS category3_name, c3p.v AS category2_id, c2n.v AS category2_name,
        c2p.v AS category1_id, c1n.v AS category1_name
    FROM sku s
    LEFT JOIN cell spu ON spu.sink_table = 'dim_spu_info' AND spu.row_key = s.spu_id AND spu.k = 'spu_name'
    LEFT JOIN cell tm ON tm.sink_table = 'dim_base_trademark' AND tm.row_key = s.trademark_id AND tm.k = 'tm_name'
    LEFT JOIN cell c3n ON c3n.sink_table = 'dim_base_category3' AND c3n.row_key = s.category3_id AND c3n.k = 'name'
    LEFT JOIN cell c3p ON c3p.sink_table = 'dim_base_category3' AND c3p.row_key = s.category3_id AND c3p.k = 'category2_id'
    LEFT JOIN cell c2n ON c2n.sink_table = 'dim_base_category2' AND c2n.row_key = c3p.v AND c2n.k = 'name'
    LEFT JOIN cell c2p ON c2p.sink_table = 'dim_base_category2' AND c2p.row_key = c3p.v AND c2p.k = 'category1_id'
    LEFT JOIN cell c1n ON c1n.sink_table = 'dim_base_category1' AND c1n.row_key = c2p.v AND c1n.k = 'name'
)
"""

SKU_DIMENSION_WIDE_SQL = CHANGES + DIMS_BODY + SKU_WIDE_BODY + "SELECT * FROM wide\n"

SKU_SUMS = r"""
    CAST(sum(CAST(coalesce(order_price, 0) * coalesce(sku_num, 0) AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS original_amount,
    CAST(sum(coalesce(split_activity_amount, 0)) AS DECIMAL(38,2)) AS activity_reduce_amount,
    CAST(sum(coalesce(split_coupon_amount, 0)) AS DECIMAL(38,2)) AS coupon_reduce_amount,
    CAST(sum(coalesce(split_total_amount, 0)) AS DECIMAL(38,2)) AS order_amount"""

SKU_NAMES = r"""w.sku_name, w.spu_id, w.spu_name, w.trademark_id, w.trademark_name, w.category1_id, w.category1_name,
    w.category2_id, w.category2_name, w.category3_id, w.category3_name"""

SKU_ORDER_WINDOW_SQL = CHANGES + ORDERS_BODY + DIMS_BODY + SKU_WIDE_BODY + r"""
, sums AS (
    SELECT ts * 1000 - (ts * 1000) % 10000 AS w0, sku_id, """ + SKU_SUMS + r"""
    FROM details WHERE sku_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT strftime(make_timestamp(w0 * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
    strftime(make_timestamp((w0 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
    strftime(make_timestamp(w0 * 1000), '%Y-%m-%d') AS cur_date,
    s.sku_id, """ + SKU_NAMES + r""", s.original_amount, s.activity_reduce_amount, s.coupon_reduce_amount, s.order_amount
FROM sums s LEFT JOIN wide w ON w.sku_id = s.sku_id
"""

DAILY_SKU_ORDERS_SQL = CHANGES + ORDERS_BODY + DIMS_BODY + SKU_WIDE_BODY + r"""
, sums AS (
    SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS order_date, sku_id, """ + SKU_SUMS + r"""
    FROM details WHERE sku_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT s.order_date, s.sku_id, """ + SKU_NAMES + r""", s.original_amount, s.activity_reduce_amount,
    s.coupon_reduce_amount, s.order_amount
FROM sums s LEFT JOIN wide w ON w.sku_id = s.sku_id
"""

PROVINCE_NAMES = r"""
, prov AS (
    SELECT r.row_key AS province_id, c.v AS province_name FROM dim_rows r
    LEFT JOIN cells_kept c ON c.sink_table = r.sink_table AND c.row_key = r.row_key AND c.k = 'name'
    WHERE r.sink_table = 'dim_base_province'
)
"""

PROVINCE_ORDER_WINDOW_SQL = CHANGES + ORDERS_BODY + DIMS_BODY + PROVINCE_NAMES + r"""
SELECT """ + WINDOW_LABELS + r""", s.province_id, p.province_name, s.order_count, s.order_amount
FROM (SELECT ts * 1000 - (ts * 1000) % 10000 AS w, province_id, count(DISTINCT order_id) AS order_count,
             CAST(sum(coalesce(split_total_amount, 0)) AS DECIMAL(38,2)) AS order_amount
      FROM details WHERE order_id IS NOT NULL AND province_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL) s
LEFT JOIN prov p ON p.province_id = s.province_id
"""

DAILY_PROVINCE_ORDERS_SQL = CHANGES + ORDERS_BODY + DIMS_BODY + PROVINCE_NAMES + r"""
SELECT s.order_date, s.province_id, p.province_name, s.order_count, s.order_amount
FROM (SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS order_date, province_id,
             count(DISTINCT order_id) AS order_count,
             CAST(sum(coalesce(split_total_amount, 0)) AS DECIMAL(38,2)) AS order_amount
      FROM details WHERE order_id IS NOT NULL AND province_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL) s
LEFT JOIN prov p ON p.province_id = s.province_id
"""

FACTS_BODY = r"""
, fact_log AS (
    SELECT source_table AS rt, source_type AS rty, -1 AS pos, CAST(NULL AS BIGINT) AS ts_ms, false AS removed,
           source_table, source_type, sink_table, sink_columns
    FROM (SELECT DISTINCT * FROM fact_rules)
    UNION ALL
    SELECT CASE WHEN op = 'd' THEN before.source_table ELSE after.source_table END,
           CASE WHEN op = 'd' THEN before.source_type ELSE after.source_type END, binlog_pos, ts_ms, op = 'd',
           CASE WHEN op = 'd' THEN NULL ELSE after.source_table END,
           CASE WHEN op = 'd' THEN NULL ELSE after.source_type END,
           CASE WHEN op = 'd' THEN NULL ELSE after.sink_table END,
           CASE WHEN op = 'd' THEN NULL ELSE after.sink_columns END
    FROM rule_changes WHERE config_table = 'table_process_dwd'
), fact_versions AS (
    SELECT *, ts_ms * 1000 AS from_us, lead(ts_ms) OVER (PARTITION BY rt, rty ORDER BY pos) * 1000 AS to_us
    FROM fact_log
), routed_facts AS (
    SELECT c.topic_partition, c.topic_offset, v.sink_table, c.ts, c.data, v.sink_columns
    FROM ch c JOIN fact_versions v
      ON c.table_name = v.rt AND c.type = v.rty AND NOT v.removed
     AND (v.from_us IS NULL OR epoch_us(c.arrival_time) >= v.from_us)
     AND (v.to_us IS NULL OR epoch_us(c.arrival_time) < v.to_us)
    WHERE len(json_keys(c.data)) > 0
), payload_cells AS (
    SELECT topic_partition, topic_offset, k, json_extract_string(data, '$."' || k || '"') AS v
    FROM (SELECT *, unnest(json_keys(data)) AS k FROM routed_facts)
    WHERE list_contains(string_split(sink_columns, ','), k)
)
"""

CURRENT_FACT_RULES_SQL = CHANGES + FACTS_BODY + r"""
SELECT source_table, source_type, sink_table, sink_columns FROM fact_versions WHERE to_us IS NULL AND NOT removed
"""

BASE_DB_ROUTE_SQL = CHANGES + FACTS_BODY + r"""
SELECT r.topic_partition, r.topic_offset, r.sink_table, r.ts,
    coalesce((SELECT map_from_entries(list(struct_pack(k := p.k, v := p.v))) FROM payload_cells p
              WHERE p.topic_partition = r.topic_partition AND p.topic_offset = r.topic_offset AND p.v IS NOT NULL),
             MAP {}) AS payload
FROM routed_facts r
"""

REGISTER_WINDOW_SQL = CHANGES + FACTS_BODY + r"""
, regs AS (
    SELECT epoch(try_strptime(c.v, '%Y-%m-%d %H:%M:%S')) AS reg_s
    FROM routed_facts r
    JOIN payload_cells i ON i.topic_partition = r.topic_partition AND i.topic_offset = r.topic_offset
                        AND i.k = 'id' AND i.v IS NOT NULL
    JOIN payload_cells c ON c.topic_partition = r.topic_partition AND c.topic_offset = r.topic_offset
                        AND c.k = 'create_time' AND c.v IS NOT NULL
    WHERE r.sink_table = 'dwd_user_register'
      AND regexp_full_match(c.v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(c.v, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT """ + WINDOW_LABELS + r""", register_ct
FROM (SELECT CAST(reg_s AS BIGINT) * 1000 - (CAST(reg_s AS BIGINT) * 1000) % 10000 AS w, count(*) AS register_ct
      FROM regs GROUP BY ALL)
"""

UNPAID_ORDER_ALERTS_SQL = CHANGES + PAYMENTS_BODY + f"""
, placed AS (
    SELECT {_txt('data', 'id')} AS order_id, min(ts) AS placed_ts,
        arg_max(struct_pack(u := {_txt('data', 'user_id')}, a := {_money('data', 'total_amount')}), ord) AS header
    FROM shop WHERE table_name = 'order_info' AND type = 'insert' AND {_txt('data', 'id')} IS NOT NULL GROUP BY 1
), paid AS (
    SELECT order_id, min(ts) AS paid_ts FROM payments GROUP BY order_id
)
SELECT order_id, header.u AS user_id, header.a AS total_amount, placed_ts, placed_ts + 900 AS due_ts, paid_ts
FROM placed LEFT JOIN paid USING (order_id)
WHERE placed_ts + 905 <= (SELECT max(ts) FROM shop) AND (paid_ts IS NULL OR paid_ts > placed_ts + 900)
"""

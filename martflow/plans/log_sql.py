"""Reference SQL (DuckDB dialect) for the behaviour-log jobs, used to test them.

Each constant states what one job returns, over the landed tables registered as views under their
own names. The SQL is written independently of the Spark plans: plain window functions and JSON path
functions over the raw text.
"""

# Messages once each, parsed as JSON when valid, and the first reason a message is unusable.
LOG_RECORDS = r"""
WITH msg AS (
    SELECT DISTINCT topic_partition, topic_offset, arrival_time, value FROM app_log
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM msg
), checked AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(json_type(j, '$.page'), '') <> 'OBJECT'
                 AND coalesce(json_type(j, '$.start'), '') <> 'OBJECT' THEN 'no_page_or_start'
            WHEN coalesce(json_type(j, '$.common.mid'), '') <> 'VARCHAR'
                 OR json_extract_string(j, '$.common.mid') = '' THEN 'no_mid'
            WHEN NOT (coalesce(json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'), false)
                      OR (coalesce(json_type(j, '$.ts') = 'VARCHAR', false)
                          AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+'))) THEN 'no_ts'
        END AS reason
    FROM parsed
), valid AS (
    SELECT topic_partition, topic_offset, arrival_time, j,
        json_extract_string(j, '$.common.mid') AS mid,
        CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
        coalesce(json_type(j, '$.start') = 'OBJECT', false) AS has_start,
        json_extract_string(j, '$.common.is_new') AS is_new_sent
    FROM checked WHERE reason IS NULL
), firsts AS (
    SELECT mid,
        CASE WHEN is_new_sent = '1' THEN DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)
             ELSE DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) - 1 END AS first_visit_date
    FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY arrival_time, topic_partition, topic_offset) AS rn
          FROM valid) WHERE rn = 1
), repaired AS (
    SELECT v.*, f.first_visit_date,
        DATE '1970-01-01' + CAST(floor(v.ts / 86400000) AS INTEGER) AS day,
        CASE WHEN v.is_new_sent = '1'
                  AND DATE '1970-01-01' + CAST(floor(v.ts / 86400000) AS INTEGER) <> f.first_visit_date
             THEN '0' ELSE v.is_new_sent END AS is_new
    FROM valid v JOIN firsts f USING (mid)
), pages AS (
    SELECT topic_partition, topic_offset, arrival_time, day,
        mid,
        json_extract_string(j, '$.common.uid') AS uid,
        json_extract_string(j, '$.common.sid') AS sid,
        json_extract_string(j, '$.common.vc') AS vc,
        json_extract_string(j, '$.common.ch') AS ch,
        json_extract_string(j, '$.common.ar') AS ar,
        is_new,
        json_extract_string(j, '$.page.page_id') AS page_id,
        json_extract_string(j, '$.page.last_page_id') AS last_page_id,
        json_extract_string(j, '$.page.item') AS item,
        json_extract_string(j, '$.page.item_type') AS item_type,
        json_extract_string(j, '$.page.during_time') AS during_time,
        ts
    FROM repaired WHERE NOT has_start
)
"""

WINDOW_LABELS = r"""
    strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
    strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
    strftime(make_timestamp(w * 1000), '%Y-%m-%d') AS cur_date"""

LOG_REJECTS_SQL = LOG_RECORDS + r"""
SELECT topic_partition, topic_offset, value, reason FROM checked WHERE reason IS NOT NULL
"""

BASE_LOG_SPLIT_SQL = LOG_RECORDS + r"""
SELECT topic_partition, topic_offset, mid, uid, sid, vc, ch, ar, is_new, page_id, last_page_id, item,
       item_type, during_time, ts
FROM pages
"""

START_LOG_FACTS_SQL = LOG_RECORDS + r"""
SELECT topic_partition, topic_offset, mid,
    json_extract_string(j, '$.common.uid') AS uid, json_extract_string(j, '$.common.sid') AS sid,
    json_extract_string(j, '$.common.vc') AS vc, json_extract_string(j, '$.common.ch') AS ch,
    json_extract_string(j, '$.common.ar') AS ar, is_new,
    json_extract_string(j, '$.start.entry') AS entry,
    json_extract_string(j, '$.start.loading_time') AS loading_time,
    json_extract_string(j, '$.start.open_ad_id') AS open_ad_id,
    json_extract_string(j, '$.start.open_ad_ms') AS open_ad_ms,
    json_extract_string(j, '$.start.open_ad_skip_ms') AS open_ad_skip_ms,
    ts
FROM repaired WHERE has_start
"""

ERROR_LOG_FACTS_SQL = LOG_RECORDS + r"""
SELECT topic_partition, topic_offset, mid,
    json_extract_string(j, '$.err.error_code') AS error_code,
    json_extract_string(j, '$.err.msg') AS msg, ts
FROM valid WHERE json_type(j, '$.err') = 'OBJECT'
"""

DEVICE_FIRST_VISIT_SQL = LOG_RECORDS + r"""
SELECT mid, first_visit_date FROM firsts
"""

REPAIRED_IS_NEW_SQL = LOG_RECORDS + r"""
SELECT topic_partition, topic_offset, mid, day AS visit_date, first_visit_date, '1' AS is_new_sent
FROM repaired WHERE is_new_sent = '1' AND is_new = '0'
"""

DISPLAY_FACTS_SQL = LOG_RECORDS + r"""
, elems AS (
    SELECT r.*, CAST(p.pos AS INTEGER) AS pos, json_extract(r.j, '$.displays[' || p.pos || ']') AS e
    FROM repaired r,
         LATERAL (SELECT unnest(range(CAST(json_array_length(r.j, '$.displays') AS BIGINT))) AS pos) p
    WHERE NOT r.has_start AND json_type(r.j, '$.displays') = 'ARRAY'
)
SELECT topic_partition, topic_offset, pos, mid, json_extract_string(j, '$.common.uid') AS uid, is_new,
    json_extract_string(j, '$.page.page_id') AS page_id,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.display_type') END AS display_type,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.item') END AS item,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.item_type') END AS item_type,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.pos_id') END AS pos_id,
    ts
FROM elems
"""

ACTION_FACTS_SQL = LOG_RECORDS + r"""
, elems AS (
    SELECT r.*, CAST(p.pos AS INTEGER) AS pos, json_extract(r.j, '$.actions[' || p.pos || ']') AS e
    FROM valid r,
         LATERAL (SELECT unnest(range(CAST(json_array_length(r.j, '$.actions') AS BIGINT))) AS pos) p
    WHERE NOT r.has_start AND json_type(r.j, '$.actions') = 'ARRAY'
)
SELECT topic_partition, topic_offset, pos, mid, json_extract_string(j, '$.common.uid') AS uid,
    json_extract_string(j, '$.page.page_id') AS page_id,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.action_id') END AS action_id,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.item') END AS item,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.item_type') END AS item_type,
    CASE WHEN json_type(e) = 'OBJECT'
              AND regexp_full_match(coalesce(json_extract_string(e, '$.ts'), ''), '-?[0-9]+')
         THEN CAST(json_extract_string(e, '$.ts') AS BIGINT) END AS action_ts,
    ts
FROM elems
"""

# Search tokens: ordered alternation of Han dictionary words (longest first), runs of non-Han
# letters and digits, and single Han characters.
KEYWORD_TOKENS_BODY = r"""
, pattern AS (
    SELECT '(?:' || coalesce(string_agg(word, '|' ORDER BY length(word) DESC, word) || '|', '')
           || '(?:[^\P{L}\p{Han}]|\p{Nd})+|\p{Han})' AS re
    FROM (SELECT DISTINCT word FROM segment_words WHERE regexp_full_match(word, '\p{Han}+'))
), searches AS (
    SELECT p.topic_partition, p.topic_offset, p.ts,
           regexp_extract_all(lower(p.item), (SELECT re FROM pattern), 0) AS toks
    FROM pages p
    WHERE p.last_page_id = 'search' AND p.item_type = 'keyword' AND p.item IS NOT NULL
), tokens AS (
    SELECT topic_partition, topic_offset, CAST(g.i - 1 AS INTEGER) AS pos, toks[g.i] AS keyword, ts
    FROM searches, LATERAL (SELECT unnest(range(1, CAST(len(toks) AS BIGINT) + 1)) AS i) g
    UNION ALL
    SELECT topic_partition, topic_offset, 0, NULL, ts FROM searches WHERE len(toks) = 0
)
"""

KEYWORD_TOKENS_SQL = LOG_RECORDS + KEYWORD_TOKENS_BODY + r"""
SELECT topic_partition, topic_offset, pos, keyword, ts FROM tokens
"""

KEYWORD_WINDOW_SQL = LOG_RECORDS + KEYWORD_TOKENS_BODY + r"""
SELECT """ + WINDOW_LABELS + r""", keyword, keyword_count
FROM (SELECT ts - ts % 10000 AS w, keyword, count(*) AS keyword_count FROM tokens GROUP BY ALL)
"""

DAILY_KEYWORD_COUNTS_SQL = LOG_RECORDS + KEYWORD_TOKENS_BODY + r"""
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS search_date, keyword,
       count(*) AS keyword_count
FROM tokens GROUP BY ALL
"""

TRAFFIC_BODY = r"""
, flagged AS (
    SELECT *,
        CASE WHEN lag(day) OVER (PARTITION BY mid ORDER BY arrival_time, topic_partition, topic_offset)
                  IS NOT DISTINCT FROM day THEN 0 ELSE 1 END AS uv,
        CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END AS sv,
        CASE WHEN regexp_full_match(coalesce(during_time, ''), '-?[0-9]+') THEN CAST(during_time AS BIGINT)
             ELSE 0 END AS dur
    FROM pages
), traffic AS (
    SELECT """ + WINDOW_LABELS + r""", vc, ch, ar, is_new, uv_ct, sv_ct, pv_ct, dur_sum
    FROM (SELECT ts - ts % 10000 AS w, vc, ch, ar, is_new,
                 CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(sv) AS BIGINT) AS sv_ct, count(*) AS pv_ct,
                 CAST(sum(dur) AS BIGINT) AS dur_sum
          FROM flagged GROUP BY ALL)
)
"""

TRAFFIC_WINDOW_SQL = LOG_RECORDS + TRAFFIC_BODY + "SELECT * FROM traffic\n"

DAILY_TRAFFIC_BY_CHANNEL_SQL = LOG_RECORDS + TRAFFIC_BODY + r"""
SELECT CAST(cur_date AS DATE) AS visit_date, vc, ch, ar, is_new,
       CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(sv_ct) AS BIGINT) AS sv_ct,
       CAST(sum(pv_ct) AS BIGINT) AS pv_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
FROM traffic GROUP BY ALL
"""

HOME_DETAIL_WINDOW_SQL = LOG_RECORDS + r"""
, flagged AS (
    SELECT *,
        CASE WHEN lag(day) OVER (PARTITION BY mid, page_id ORDER BY arrival_time, topic_partition, topic_offset)
                  IS NOT DISTINCT FROM day THEN 0 ELSE 1 END AS uv
    FROM pages WHERE page_id IN ('home', 'good_detail')
)
SELECT """ + WINDOW_LABELS + r""", home_uv_ct, good_detail_uv_ct
FROM (SELECT ts - ts % 10000 AS w,
             CAST(sum(CASE WHEN page_id = 'home' THEN 1 ELSE 0 END) AS BIGINT) AS home_uv_ct,
             CAST(sum(CASE WHEN page_id = 'good_detail' THEN 1 ELSE 0 END) AS BIGINT) AS good_detail_uv_ct
      FROM flagged WHERE uv = 1 GROUP BY ALL)
"""

LOGINS_BODY = r"""
, logins AS (
    SELECT *, lag(day) OVER (PARTITION BY uid ORDER BY arrival_time, topic_partition, topic_offset) AS prev_day
    FROM pages WHERE uid IS NOT NULL {entry_filter}
), kept AS (
    SELECT topic_partition, topic_offset, uid, day AS login_date, ts,
        CAST(CASE WHEN prev_day IS NOT NULL
                       AND ts > (prev_day - DATE '1970-01-01') * 86400000 + 604800000 THEN 1 ELSE 0 END AS BIGINT)
            AS back
    FROM logins WHERE prev_day IS NULL OR prev_day <> day
)
"""

USER_DAILY_LOGINS_SQL = LOG_RECORDS + LOGINS_BODY.format(entry_filter="") + r"""
SELECT * FROM kept
"""

LOGIN_SUMMARY = r"""
SELECT """ + WINDOW_LABELS + r""", back_ct, uu_ct
FROM (SELECT ts - ts % 10000 AS w, CAST(sum(back) AS BIGINT) AS back_ct, count(*) AS uu_ct FROM kept GROUP BY ALL)
"""

LOGIN_WINDOW_SQL = LOG_RECORDS + LOGINS_BODY.format(entry_filter="") + LOGIN_SUMMARY

LOGIN_WINDOW_ENTRY_ONLY_SQL = (
    LOG_RECORDS
    + LOGINS_BODY.format(entry_filter="AND (last_page_id IS NULL OR last_page_id = 'login')")
    + LOGIN_SUMMARY
)

# Exact distinct devices; the approximate job must lie within its error bound of these.
DAILY_UNIQUE_VISITORS_EXACT_SQL = LOG_RECORDS + r"""
SELECT day AS visit_date, ch, count(DISTINCT mid) AS visitors FROM pages GROUP BY ALL
"""

SESSION_SUMMARY_SQL = LOG_RECORDS + r"""
, ordered AS (
    SELECT *, row_number() OVER (PARTITION BY mid, sid ORDER BY ts, arrival_time, topic_partition, topic_offset) AS rn,
           row_number() OVER (PARTITION BY mid, sid ORDER BY ts DESC, arrival_time DESC, topic_partition DESC,
                              topic_offset DESC) AS rn_desc,
           row_number() OVER (PARTITION BY mid, sid ORDER BY (uid IS NULL), ts DESC, arrival_time DESC,
                              topic_partition DESC, topic_offset DESC) AS rn_uid
    FROM pages
)
SELECT mid, sid,
    max(CASE WHEN rn_uid = 1 THEN uid END) AS uid,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_views,
    CAST(sum(CASE WHEN regexp_full_match(coalesce(during_time, ''), '-?[0-9]+') THEN CAST(during_time AS BIGINT)
                  ELSE 0 END) AS BIGINT) AS time_on_page,
    max(CASE WHEN rn = 1 THEN page_id END) AS entry_page,
    max(CASE WHEN rn_desc = 1 THEN page_id END) AS exit_page,
    CAST(sum(CASE WHEN last_page_id = 'search' THEN 1 ELSE 0 END) AS BIGINT) AS searches
FROM ordered GROUP BY mid, sid
"""

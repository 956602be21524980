"""Behaviour-log jobs against their reference SQL, on generated tables and on the odd-rows copy."""

import pytest

from martflow.plans import log_jobs as J
from martflow.plans import log_sql as S
from tests.compare import assert_same, duck

CASES = {
    "log_rejects": (J.log_rejects, S.LOG_REJECTS_SQL),
    "base_log_split": (J.base_log_split, S.BASE_LOG_SPLIT_SQL),
    "start_log_facts": (J.start_log_facts, S.START_LOG_FACTS_SQL),
    "error_log_facts": (J.error_log_facts, S.ERROR_LOG_FACTS_SQL),
    "display_facts": (J.display_facts, S.DISPLAY_FACTS_SQL),
    "action_facts": (J.action_facts, S.ACTION_FACTS_SQL),
    "device_first_visit": (J.device_first_visit, S.DEVICE_FIRST_VISIT_SQL),
    "repaired_is_new": (J.repaired_is_new, S.REPAIRED_IS_NEW_SQL),
    "keyword_tokens": (J.keyword_tokens, S.KEYWORD_TOKENS_SQL),
    "keyword_window": (J.keyword_window, S.KEYWORD_WINDOW_SQL),
    "daily_keyword_counts": (J.daily_keyword_counts, S.DAILY_KEYWORD_COUNTS_SQL),
    "traffic_window": (J.traffic_window, S.TRAFFIC_WINDOW_SQL),
    "daily_traffic_by_channel": (J.daily_traffic_by_channel, S.DAILY_TRAFFIC_BY_CHANNEL_SQL),
    "home_detail_window": (J.home_detail_window, S.HOME_DETAIL_WINDOW_SQL),
    "user_daily_logins": (J.user_daily_logins, S.USER_DAILY_LOGINS_SQL),
    "login_window": (J.login_window, S.LOGIN_WINDOW_SQL),
    "login_window_entry_only": (J.login_window_entry_only, S.LOGIN_WINDOW_ENTRY_ONLY_SQL),
    "session_summary": (J.session_summary, S.SESSION_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_visitors_within_bound(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    approx = {(r.visit_date, r.ch): r.visitors for r in J.daily_unique_visitors_approx(spark, path).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(path).sql(S.DAILY_UNIQUE_VISITORS_EXACT_SQL).fetchall()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k

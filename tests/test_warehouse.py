"""The stored warehouse and the history of dimension rows."""


from pyspark.sql import functions as F

from martflow.plans import log_jobs, trade_jobs
from martflow.plans.warehouse import LOG_TABLES, Warehouse, build_warehouse
from tests.compare import rows_of_spark
from tests.landed import T0, change, write_inputs


def test_stored_tables_equal_their_jobs_and_a_second_run_replaces_them(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    first = sorted(map(tuple, build_warehouse(spark, folder, str(tmp_path)).collect()))
    assert len(first) == 21 and first == sorted(map(tuple, build_warehouse(spark, folder, str(tmp_path)).collect()))
    house = Warehouse(spark, str(tmp_path))
    for layer, name, count in first:
        job = getattr(log_jobs, name, None) or getattr(trade_jobs, name)
        want = job(spark, folder)
        got = rows_of_spark(house.table(layer, name).current().select(*want.columns))
        assert got == rows_of_spark(want) and sum(got.values()) == count, name
    assert set(LOG_TABLES.values()) < {name for _, name, _ in first}


def test_versions_of_dimension_rows(spark, tmp_path):
    rule = {"source_table": "t1", "source_type": None, "sink_table": "dim_t1", "sink_columns": "id,a,b", "sink_family": "info", "sink_row_key": "id"}
    put = lambda type_, **data: change("t1", type_, 1, data)
    changes = [
        put("insert", id=1, a="x"), put("update", id=1, a="x", b=None), put("update", id=1, a="y"), put("delete", id=1, a="y"),
        put("delete", id=1, a="y"), put("insert", id=1, b="z"), put("insert", id=2, a="x"), put("update", id=2, a="x", b="q"),
    ]
    at = int(T0.timestamp() * 1000) + 6500  # between the last two changes, which arrive a second apart
    folder = write_inputs(spark, str(tmp_path), changes=changes, dim_rules=[("t1", "dim_t1", "id,a,b", "info", "id")],
                          rule_changes=[(1, "table_process_dim", "u", rule, rule, at)])
    got = [
        (r.row_key, r.version, "".join(v for k, v in sorted(r.attrs.items()) if k != "id"), r.start, r.end)
        for r in trade_jobs.dim_history(spark, folder).withColumns({
            "start": F.unix_millis("valid_from") - int(T0.timestamp() * 1000), "end": F.unix_millis("valid_to") - int(T0.timestamp() * 1000),
        }).orderBy("row_key", "version").collect()
    ]
    assert got == [("1", 1, "x", 0, 2000), ("1", 2, "y", 2000, 3000), ("1", 3, "z", 5000, 6500), ("2", 1, "x", 6000, 6500), ("2", 2, "xq", 7000, None)]


def test_versions_in_force_are_the_dimension_rows(spark, data_root):
    for folder in (f"{data_root}/odd", f"{data_root}/sf0.001"):
        history = trade_jobs.dim_history(spark, folder)
        assert rows_of_spark(history.where("valid_to is null").select("sink_table", "row_key", "attrs")) == rows_of_spark(trade_jobs.dim_sync(spark, folder))

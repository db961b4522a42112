"""Physical plans: routing adds no shuffle or join, merges run no Python
and form no pairs, and the one-pass type 2 merge shares its window input."""

from datetime import datetime

from lakeload.operators import scd
from lakeload.operators.routing import route_files

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_is_a_projection(spark):
    entity = spark.createDataFrame(
        [(1, r"^a_\d+$", "na", "t1"), (2, "b", "unzip", "t2")], "table_id int, file_pattern string, preproc string, table_nm string"
    )
    files = spark.createDataFrame([("file:/lake/a_1",), ("file:/lake/xb",)], "path string")
    plan = _plan(route_files(files, entity))
    assert "Exchange" not in plan and "Join" not in plan and "NestedLoop" not in plan


def test_merges_run_no_python_and_form_no_pairs(spark):
    rows = "id bigint, name string, seg string"
    target = spark.createDataFrame(
        [(1, "a", "X", datetime(2024, 1, 1), None, True)], rows + ", effective_date timestamp, end_date timestamp, is_current boolean"
    )
    batch = spark.createDataFrame([(1, "a", "Y", datetime(2024, 2, 1)), (2, "b", "X", datetime(2024, 3, 1))], rows + ", _stamp timestamp")
    one_pass = scd.merge_batches(target, batch, ["id"], ["seg"], "_stamp")
    one_pass.collect()
    plan = _plan(one_pass)
    assert not any(n in plan for n in PYTHON_NODES)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "ReusedExchange" in plan
    for df in (
        scd.scd2_merge(target, batch.drop("_stamp"), ["id"], ["seg"], datetime(2024, 2, 1)),
        scd.scd1_merge(target.drop("effective_date", "end_date", "is_current"), batch.drop("_stamp"), ["id"]),
    ):
        p = _plan(df)
        assert not any(n in p for n in PYTHON_NODES) and "NestedLoop" not in p and "Cartesian" not in p


def test_type2_merge_passes_once_over_the_batches_of_a_key(spark):
    rows = "id bigint, seg string"
    target = spark.createDataFrame([], rows + ", effective_date timestamp, end_date timestamp, is_current boolean")
    batch = spark.createDataFrame([(1, "Y", datetime(2024, 2, 1))], rows + ", _stamp timestamp")
    plan = _plan(scd.merge_batches(target, batch, ["id"], ["seg"], "_stamp"))
    assert "RowFrame, unboundedpreceding$(), unboundedfollowing$()" in plan
    assert "RowFrame, 1, unboundedfollowing$()" not in plan

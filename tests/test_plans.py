"""Physical plans: pruned scans, one parse per payload, no Python, one shuffle per aggregate."""

from eventide.operators.report import top_users
from eventide.operators.rollup import user_rollup
from eventide.plans import bronze, shared_events
from eventide.sources.tables import read_silver, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_reads_only_the_columns_it_needs(spark, data_dir):
    silver = read_silver(spark, table_path(f"{data_dir}/sf0.01", "silver_windows"))
    plan = _plan(user_rollup(silver))
    assert "ReadSchema: struct<user_id:int,avg_value:double,event_count:bigint>" in plan
    assert plan.count("Exchange") == 1


def test_topic_silver_parses_each_payload_once_without_python(spark, data_dir):
    plan = _plan(bronze.topic_window_metrics_1m(spark, f"{data_dir}/sf0.01"))
    assert plan.count("from_json(") == 1
    for slow in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert slow not in plan
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_events_silver_is_one_partial_and_one_final_aggregate(spark, data_dir):
    plan = _plan(shared_events.events_silver_1m(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan


def test_top_k_does_not_sort_everything(spark, data_dir):
    gold = shared_events.events_gold(spark, f"{data_dir}/sf0.01")
    assert "TakeOrderedAndProject" in _plan(top_users(gold, 10))

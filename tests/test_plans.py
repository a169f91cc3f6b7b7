"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os

from reelstats.operators.cleaning import clean_lines
from reelstats.operators.metrics import daily_summary
from reelstats.operators.ranking import top_n
from reelstats.plans import reports
from reelstats.plans.daily import summary_of_stored
from reelstats.sources.topic import day_extract, once_per_record


def _plan(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain("formatted")
    return out.getvalue()


def _folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_day_extract_pushes_the_time_range_to_the_scan(spark, data_root):
    topic = spark.read.parquet(f"{_folder(data_root)}/behavior_topic.parquet")
    plan = _plan(day_extract(topic, "2024-03-09"))
    assert "PushedFilters: [IsNotNull(msg_time), GreaterThanOrEqual(msg_time" in plan


def test_records_are_dealt_out_before_they_are_sorted(spark, data_root):
    topic = spark.read.parquet(f"{_folder(data_root)}/behavior_topic.parquet")
    plan = _plan(once_per_record(topic)).split("\n\n")[0]  # the tree, from the result down to the scan
    assert plan.count("Exchange") == 1
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_a_day_is_dealt_out_before_it_is_sorted(spark, data_root):
    topic = spark.read.parquet(f"{_folder(data_root)}/behavior_topic.parquet")
    plan = _plan(day_extract(topic, "2024-03-09")).split("\n\n")[0]
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_parts_follow_the_number_of_records(spark, data_root):
    topic = spark.read.parquet(f"{_folder(data_root)}/behavior_topic.parquet")
    assert once_per_record(topic, 50_000_000).rdd.getNumPartitions() == 50


def test_stored_detail_is_dealt_out_before_users_are_counted(spark, data_root):
    detail = spark.read.parquet(f"{_folder(data_root)}/event_detail.parquet")
    plan = _plan(summary_of_stored(detail)).split("\n\n")[0]
    assert plan.count("Exchange") == 2
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]


def test_daily_top_n_limits_before_the_exchange(spark, data_root):
    detail = spark.read.parquet(f"{_folder(data_root)}/event_detail.parquet")
    plan = _plan(top_n(daily_summary(detail), "event_date", 10))
    assert plan.count("WindowGroupLimit") >= 2
    assert "ReadSchema: struct<video_id:string,action:string,event_date:string>" in plan


def test_reports_stay_on_the_jvm(spark, data_root):
    for frame in (reports.daily_metrics_by_event_date(spark, _folder(data_root)),
                  reports.parse_landed_lines(spark, _folder(data_root)),
                  reports.detail_window_top_n(spark, _folder(data_root))):
        plan = _plan(frame)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_parse_runs_once_per_line(spark, data_root):
    lines = spark.read.parquet(f"{_folder(data_root)}/ods_behavior.parquet")
    plan = _plan(clean_lines(lines))
    assert plan.count("from_json(") == 1

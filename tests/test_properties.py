"""Laws the results obey, on the odd tables and on random made-up streams."""

import os
import random

import pytest
from pyspark.sql import functions as F
from test_lateness import topic_frame, topic_rows

from reelstats.plans import live, reports
from reelstats.streaming.live import (PV_UV, SERVING_SCHEMAS, LiveWindowJob, ParquetServing, run_until_caught_up,
                                      topic_stream)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def test_site_totals_add_up(spark, odd):
    totals = reports.daily_site_totals(spark, odd)
    bad = totals.where(F.col("events") != F.col("pv") + F.col("like_count") + F.col("comment_count")
                       + F.col("share_count"))
    assert bad.count() == 0
    detail_rows = spark.read.parquet(f"{odd}/event_detail.parquet").count()
    assert totals.agg(F.sum("events")).first()[0] == detail_rows


def test_event_day_metrics_lose_only_untimed_rows(spark, odd):
    cols = ["pv", "like_count", "comment_count", "share_count"]
    by_run = reports.daily_summary(spark.read.parquet(f"{odd}/event_detail.parquet")).agg(*[F.sum(c) for c in cols]).first()
    by_event = reports.daily_metrics_by_event_date(spark, odd).agg(*[F.sum(c) for c in cols]).first()
    detail = spark.read.parquet(f"{odd}/event_detail.parquet")
    left_out = detail.where(F.col("event_time").isNull()
                            | (F.col("event_time") > F.lit("9999-12-31 23:59:59.999999").cast("timestamp")))
    lost = left_out.agg(*[F.count_if(F.col("action") == a) for a in ("click", "like", "comment", "share")]).first()
    assert [a - b for a, b in zip(by_run, by_event)] == list(lost)


def test_window_counts_and_ranks_are_consistent(spark, odd):
    counts = reports.detail_window_pv_uv(spark, odd)
    assert counts.where((F.col("uv") < 1) | (F.col("uv") > F.col("pv"))).count() == 0
    top = reports.detail_window_top_n(spark, odd)
    per_window = top.groupBy("window_end").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("last"))
    assert per_window.where(F.col("n") != F.col("last")).count() == 0
    assert per_window.where(F.col("n") > 5).count() == 0


def _random_stream(seed, records=300):
    rng = random.Random(seed)
    steps, second = [], 0
    for _ in range(rng.randint(3, 6)):
        step = []
        for _ in range(records // 4):
            second += rng.choice([0, 0, 1, 2])
            lag = rng.choice([0, 0, 0, 1, 3, 12, 40])
            step.append((second - lag, rng.randint(1, 8), f"v{rng.randint(1, 5)}",
                         rng.choice(["click", "click", "like"])))
        steps.append(step)
    return steps


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_equals_replay_however_batched(spark, tmp_path, seed):
    steps = _random_stream(seed)
    rows = topic_rows(steps)
    source = str(tmp_path / "source")
    start = 0
    for step in steps:
        topic_frame(spark, rows[start:start + len(step)]).coalesce(1).write.mode("append").parquet(source)
        start += len(step)
    job = LiveWindowJob(str(tmp_path / "state"), ParquetServing(str(tmp_path / "serving")), kind=PV_UV)
    stream = topic_stream(spark, source, max_files_per_trigger=2, files="*.parquet")
    run_until_caught_up(job, stream, str(tmp_path / "checkpoint"))
    streamed = sorted(map(tuple, job.serving.read(spark, SERVING_SCHEMAS[PV_UV])
                          .select("window_end", "video_id", "pv", "uv").collect()))
    replayed = sorted(map(tuple, live.replay_counts(topic_frame(spark, rows)).select(
        "window_end", "video_id", "pv", "uv").collect()))
    assert streamed == replayed
    assert all(1 <= uv <= pv for _, _, pv, uv in streamed)


def test_counted_and_dropped_clicks_make_all_clicks(spark, odd):
    from reelstats.operators.lateness import judge_clicks

    topic = spark.read.parquet(f"{odd}/behavior_topic.parquet")
    closed_all = live.count_clicks(judge_clicks(live.live_clicks(topic), 10, 5).where(F.col("closed")))
    counted = live.replay_pv_uv(spark, odd)
    dropped = live.late_click_audit(spark, odd).groupBy("window_end", "video_id").agg(F.count(F.lit(1)).alias("late"))
    joined = (closed_all.join(counted.withColumnRenamed("pv", "live_pv").drop("uv"), ["window_end", "video_id"], "left")
              .join(dropped, ["window_end", "video_id"], "left")
              .select("pv", F.coalesce("live_pv", F.lit(0)).alias("live_pv"), F.coalesce("late", F.lit(0)).alias("late")))
    assert joined.where(F.col("pv") != F.col("live_pv") + F.col("late")).count() == 0
    assert joined.agg(F.sum("late")).first()[0] > 0


def test_lag_profile_against_a_direct_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    topic = spark.read.parquet(f"{folder}/behavior_topic.parquet")
    profile = {r["hour"]: r for r in live.arrival_lag_profile(spark, folder).collect()}
    events = (live.parse_live(topic, keep=("topic_partition", "msg_offset", "msg_time"), require_user=False)
              .dropDuplicates(["topic_partition", "msg_offset"]).toPandas())
    events["lag"] = events["msg_time"].astype("int64") / 1e9 - events["event_sec"]
    events["hour"] = events["msg_time"].dt.floor("h")
    for hour, group in events.groupby("hour"):
        row = profile[hour.to_pydatetime()]
        assert row["records"] == len(group)
        assert row["clicks"] == int((group["action"] == "click").sum())
        assert abs(row["lag_max"] - group["lag"].max()) < 1e-6
        assert row["beyond_delay"] == int((group["lag"] > 5).sum())
        eps = 1e-6  # the two sides round the lag in different float steps
        assert group["lag"].min() - eps <= row["lag_p50"] <= row["lag_p99"] <= row["lag_max"] + eps
    assert len(profile) == events["hour"].nunique()

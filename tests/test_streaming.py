"""Live window jobs on Structured Streaming: micro-batches, restarts, sketches."""

from test_lateness import BASE, STEPS, topic_frame, topic_rows

from reelstats.plans.live import replay_counts
from reelstats.streaming.live import (PV_UV, SERVING_SCHEMAS, TOP_N, UV_APPROX, LiveWindowJob, ParquetServing,
                                      run_until_caught_up, topic_stream)


def _stage_steps(spark, folder, steps):
    rows = topic_rows()
    start = 0
    for step in STEPS[:steps.start or 0]:
        start += len(step)
    for events in STEPS[steps]:
        topic_frame(spark, rows[start:start + len(events)]).coalesce(1).write.mode("append").parquet(folder)
        start += len(events)


def _serving(job, spark, kind):
    cols = [c.split(" ")[0] for c in SERVING_SCHEMAS[kind].split(", ")]
    return sorted(tuple(r[c] if c != "window_end" else int(r[c].timestamp()) - BASE for c in cols)
                  for r in job.serving.read(spark, SERVING_SCHEMAS[kind]).collect())


def test_one_file_per_micro_batch(spark, tmp_path):
    source = str(tmp_path / "source")
    _stage_steps(spark, source, slice(0, 6))
    job = LiveWindowJob(str(tmp_path / "state"), ParquetServing(str(tmp_path / "serving")), kind=PV_UV)
    stream = topic_stream(spark, source, max_files_per_trigger=1, files="*.parquet")
    run_until_caught_up(job, stream, str(tmp_path / "checkpoint"))
    assert _serving(job, spark, PV_UV) == [(10, "a", 3, 2), (10, "b", 2, 2), (20, "a", 1, 1), (20, "b", 1, 1),
                                           (20, "c", 1, 1)]


def test_restart_resumes_from_the_checkpoint(spark, tmp_path):
    source = str(tmp_path / "source")
    job = LiveWindowJob(str(tmp_path / "state"), ParquetServing(str(tmp_path / "serving")), kind=TOP_N, n=2)
    _stage_steps(spark, source, slice(0, 3))
    run_until_caught_up(job, topic_stream(spark, source, files="*.parquet"), str(tmp_path / "checkpoint"))
    assert _serving(job, spark, TOP_N) == []
    _stage_steps(spark, source, slice(3, 6))
    run_until_caught_up(job, topic_stream(spark, source, files="*.parquet"), str(tmp_path / "checkpoint"))
    assert _serving(job, spark, TOP_N) == [(10, 1, "a", 3), (10, 2, "b", 2), (20, 1, "a", 1), (20, 2, "b", 1)]
    # A further start with nothing new writes nothing more.
    run_until_caught_up(job, topic_stream(spark, source, files="*.parquet"), str(tmp_path / "checkpoint"))
    assert len(_serving(job, spark, TOP_N)) == 4


def test_sketch_counts_stay_within_bounds(spark, tmp_path, data_root):
    folder = f"{data_root}/sf0.001"
    job = LiveWindowJob(str(tmp_path / "state"), ParquetServing(str(tmp_path / "serving")), kind=UV_APPROX,
                        width_seconds=86400)
    run_until_caught_up(job, topic_stream(spark, folder), str(tmp_path / "checkpoint"))
    approx = {(r[0], r[1]): (r[2], r[3]) for r in job.serving.read(spark, SERVING_SCHEMAS[UV_APPROX]).collect()}
    exact = {(r["window_end"], r["video_id"]): (r["pv"], r["uv"])
             for r in replay_counts(spark.read.parquet(f"{folder}/behavior_topic.parquet"),
                                    width_seconds=86400).collect()}
    assert approx.keys() == exact.keys()
    for key, (pv, uv) in exact.items():
        assert approx[key][0] == pv
        assert abs(approx[key][1] - uv) <= max(1, 0.1 * uv)


def test_processing_time_job_uses_spark_watermark(spark, tmp_path):
    """All records in one micro-batch: Spark's watermark has not moved, so the
    click the one-at-a-time rule drops still counts."""
    from reelstats.streaming.live import start_top_n_processing_time

    source = str(tmp_path / "source")
    _stage_steps(spark, source, slice(0, 6))
    serving = ParquetServing(str(tmp_path / "serving"))
    query = start_top_n_processing_time(topic_stream(spark, source, files="*.parquet"), serving,
                                        str(tmp_path / "checkpoint"), n=2, available_now=True)
    query.awaitTermination()
    rows = serving.read(spark, "window_end TIMESTAMP, rank INT, video_id STRING, pv BIGINT").collect()
    got = sorted((int(r["window_end"].timestamp()) - BASE, r["rank"], r["video_id"], r["pv"]) for r in rows)
    assert got == [(10, 1, "a", 4), (10, 2, "b", 2), (20, 1, "a", 1), (20, 2, "b", 1)]


def test_watermarked_aggregation_counts_per_micro_batch(spark, tmp_path):
    """Spark's watermark moves between micro-batches only: fed one file per
    micro-batch, the click after the closing click of its window is counted
    when the two share a trigger's watermark."""
    from reelstats.streaming.live import start_pv_uv_watermarked

    source = str(tmp_path / "source")
    _stage_steps(spark, source, slice(0, 6))
    out = str(tmp_path / "out")
    query = start_pv_uv_watermarked(topic_stream(spark, source, max_files_per_trigger=1, files="*.parquet"),
                                    out, str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    rows = spark.read.parquet(out).collect()
    got = sorted((int(r["window_end"].timestamp()) - BASE, r["video_id"], r["pv"], r["uv"]) for r in rows)
    assert got == [(10, "a", 4, 3), (10, "b", 2, 2), (20, "a", 1, 1), (20, "b", 1, 1), (20, "c", 1, 1)]


def test_daily_summary_stream_adds_up_across_restarts(spark, tmp_path):
    import json

    from reelstats.streaming.landing import DailySummaryStream

    day = 1709942400  # 2024-03-09 00:00 UTC

    def part(rows):
        frame = spark.createDataFrame(
            [(0, off, day + sec, json.dumps({"user_id": u, "video_id": v, "action": a, "timestamp": day + sec}))
             for off, sec, u, v, a in rows],
            "topic_partition int, msg_offset long, msg_sec long, raw_json string")
        return frame.selectExpr("topic_partition", "msg_offset", "timestamp_seconds(msg_sec) AS msg_time", "raw_json")

    # Made-up events: (offset, seconds after midnight, user, video, action).
    first = [(0, 10, 1, "v1", "click"), (1, 20, 2, "v1", "like"), (1, 20, 2, "v1", "like"), (2, 30, 1, "v2", "share")]
    second = [(3, 4000, 1, "v1", "click"), (4, 4010, 3, "v1", "click"), (5, 90000, 1, "v1", "comment")]
    source, summary = str(tmp_path / "source"), DailySummaryStream(str(tmp_path / "summary"))

    def current():
        return sorted(tuple(r) for r in summary.summary(spark).select(
            "event_date", "video_id", "pv", "uv", "like_count", "comment_count", "share_count").collect())

    for rows in (first, second):
        part(rows).coalesce(1).write.mode("append").parquet(source)
        summary.start(topic_stream(spark, source, files="*.parquet"), str(tmp_path / "ckpt"),
                      available_now=True).awaitTermination()
    want = [("2024-03-09", "v1", 3, 3, 1, 0, 0), ("2024-03-09", "v2", 0, 1, 0, 0, 1),
            ("2024-03-10", "v1", 0, 1, 0, 1, 0)]
    assert current() == want


def test_raw_landing_resumes_without_loss_or_repeats(spark, tmp_path):
    from reelstats.streaming.landing import RAW_SCHEMA, start_raw_landing

    rows = topic_rows()
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    topic_frame(spark, rows[:6]).coalesce(1).write.mode("append").parquet(source)
    start_raw_landing(topic_stream(spark, source, files="*.parquet"), out, ckpt, available_now=True).awaitTermination()
    # The second delivery replays two records of the first before the rest.
    topic_frame(spark, rows[4:]).coalesce(1).write.mode("append").parquet(source)
    start_raw_landing(topic_stream(spark, source, files="*.parquet"), out, ckpt, available_now=True).awaitTermination()
    landed = spark.read.schema(RAW_SCHEMA).parquet(out)
    assert landed.count() == len(rows)
    assert landed.select("topic_partition", "msg_offset").distinct().count() == len(rows)


def test_records_land_in_any_order_and_once(spark, tmp_path):
    """One file per partition and micro-batch, days apart, with a replay and a restart."""
    from reelstats.streaming.landing import (DETAIL_SCHEMA, RAW_SCHEMA, DailySummaryStream, detail_rows,
                                             start_clean_detail, start_raw_landing)

    rows = topic_rows()
    far = [(part, offset, second + 86400 * part, text) for part in (2, 0, 1) for _, offset, second, text in rows]
    files = [[r for r in far if r[0] == part] for part in (2, 0, 1)] + [far[:5] + far[-5:]]
    source, summary = str(tmp_path / "source"), DailySummaryStream(str(tmp_path / "summary"))
    starts = {"raw": lambda s, c: start_raw_landing(s, str(tmp_path / "raw"), c, available_now=True),
              "detail": lambda s, c: start_clean_detail(s, str(tmp_path / "detail"), c, available_now=True),
              "summary": lambda s, c: summary.start(s, c, available_now=True)}
    for part in (files[:2], files[2:]):
        for lines in part:
            topic_frame(spark, lines).coalesce(1).write.mode("append").parquet(source)
        for name, start in starts.items():
            stream = topic_stream(spark, source, max_files_per_trigger=1, files="*.parquet")
            start(stream, str(tmp_path / f"ckpt-{name}")).awaitTermination()
    landed = spark.read.schema(RAW_SCHEMA).parquet(str(tmp_path / "raw"))
    assert sorted((r["topic_partition"], r["msg_offset"]) for r in landed.collect()) == sorted(r[:2] for r in far)
    want = detail_rows(topic_frame(spark, far))
    got = spark.read.schema(DETAIL_SCHEMA).parquet(str(tmp_path / "detail")).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    totals = {r["event_date"]: r["pv"] for r in summary.summary(spark).groupBy("event_date").sum("pv")
              .toDF("event_date", "pv").collect()}
    assert totals == {r["event_date"]: r["count"] for r in want.where("action = 'click'").groupBy("event_date")
                      .count().collect()}


def test_replay_in_a_later_batch_counts_once(spark, tmp_path):
    source = str(tmp_path / "source")
    rows = topic_rows()
    for lines in (rows[:3], rows[:6], rows[2:9], rows[6:]):
        topic_frame(spark, lines).coalesce(1).write.mode("append").parquet(source)
    job = LiveWindowJob(str(tmp_path / "state"), ParquetServing(str(tmp_path / "serving")), kind=PV_UV)
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    run_until_caught_up(job, topic_stream(spark, source, max_files_per_trigger=1, files="*.parquet"),
                        str(tmp_path / "checkpoint"))
    assert _serving(job, spark, PV_UV) == [(10, "a", 3, 2), (10, "b", 2, 2), (20, "a", 1, 1), (20, "b", 1, 1),
                                           (20, "c", 1, 1)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_topic_may_be_a_file_or_a_folder_but_must_exist(spark, tmp_path, data_root):
    import pytest
    from pyspark.errors import AnalysisException

    from reelstats.streaming.landing import stream_raw_landing

    one = f"{data_root}/sf0.001"
    spark.read.parquet(f"{one}/behavior_topic.parquet").repartition(3).write.parquet(
        str(tmp_path / "behavior_topic.parquet"))
    counts = [stream_raw_landing(spark, folder).count() for folder in (one, str(tmp_path))]
    assert counts[0] == counts[1] > 0
    with pytest.raises(AnalysisException):
        topic_stream(spark, str(tmp_path / "missing"))

"""What the streams keep between micro-batches stays small, and their tables can be repaired in between."""

import json
import os

from test_lateness import BASE, topic_frame

from reelstats.plans.live import backfill_counts, repair_serving, replay_counts
from reelstats.streaming.landing import DailySummaryStream, timed_rows
from reelstats.streaming.live import (PV_UV, SERVING_SCHEMAS, TOP_N, LiveWindowJob, ParquetServing, run_until_caught_up,
                                      start_pv_uv_watermarked, topic_stream)
from reelstats.streaming.seen import SeenRecords, merged_ranges
from reelstats.streaming.state import MergedRuns


def test_few_folders_hold_any_number_of_batches():
    runs = MergedRuns("x", "n INT")
    assert [len(runs.folders(n)) for n in (20, 200, 4096)] == [6, 4, 1]
    assert max(len(runs.folders(n)) for n in range(100_000)) <= 7 * 6
    for n in range(600):  # a folder is used anew only when nothing needs its old rows
        assert len(set(runs.folders(n))) == len(runs.folders(n))


def test_merged_runs_keep_every_row_once(spark, tmp_path):
    runs = MergedRuns(str(tmp_path / "runs"), "n BIGINT")
    for batch in range(19):
        for _ in range(1 + (batch % 6 == 1)):  # some batches run twice
            runs.add(spark.range(batch, batch + 1).toDF("n"), batch)
            runs.merge(spark, batch, lambda rows: rows.coalesce(1))
        assert sorted(r[0] for r in runs.through(spark, batch).collect()) == list(range(batch + 1))


def test_ranges_merge_across_batches(spark, tmp_path):
    seen = SeenRecords(str(tmp_path / "seen"))
    taken = []
    for batch, offsets in enumerate([range(0, 10), range(10, 20), range(65_530, 65_545), [*range(5, 15), 30], range(20, 30)]):
        rows = topic_frame(spark, [(p, i, BASE, "") for i in offsets for p in (0, 1)])
        for _ in range(2):
            taken_now = [(r[0], r[1]) for r in seen.fresh(rows, batch).select("topic_partition", "msg_offset").collect()]
            seen.remember(rows, batch)
        taken += taken_now
    assert sorted(taken) == [(p, i) for p in (0, 1) for i in [*range(31), *range(65_530, 65_545)]]
    ranges = sorted(map(tuple, seen.ranges.before(spark, 5).collect()))
    assert ranges == [(p, *r) for p in (0, 1) for r in [(0, 30), (65_530, 65_544)]]
    assert len(os.listdir(tmp_path / "seen")) <= 4
    overlapping = spark.createDataFrame([(0, 1, 9), (0, 2, 3), (0, 5, 12), (0, 14, 14)], "topic_partition int, first long, last long")
    assert sorted(map(tuple, merged_ranges(overlapping).collect())) == [(0, 1, 12), (0, 14, 14)]


def _clicks(steps, start=0):
    """Made-up clicks, one list of (second, user, video) for each file."""
    rows, offset = [], start
    for step in steps:
        rows.append([])
        for second, user, video in step:
            event = {"user_id": user, "video_id": video, "action": "click", "timestamp": BASE + second}
            rows[-1].append((0, offset, BASE + second, json.dumps(event)))
            offset += 1
    return rows


def _run(spark, job, source, checkpoint):
    run_until_caught_up(job, topic_stream(spark, source, max_files_per_trigger=1, files="*.parquet"), checkpoint)


def test_a_live_table_is_repaired_in_place_and_the_job_goes_on(spark, tmp_path):
    files = _clicks([[(s + i, i % 3, v) for i in range(20) for v in "abc"[:1 + i % 3]] for s in range(0, 80, 20)])
    missed = [(1, i, BASE + 31, row[3]) for i, row in enumerate(files[0])]
    everything = topic_frame(spark, [row for lines in files for row in lines] + missed)
    jobs = {kind: LiveWindowJob(str(tmp_path / kind / "state"), ParquetServing(str(tmp_path / kind / "serving")), kind=kind)
            for kind in (PV_UV, TOP_N)}
    source = str(tmp_path / "source")
    for part in (files[:2], files[2:]):
        for lines in part:
            topic_frame(spark, lines).coalesce(1).write.mode("append").parquet(source)
        for kind, job in jobs.items():
            _run(spark, job, source, str(tmp_path / kind / "checkpoint"))
        if part[0] is files[0]:  # the job stands while its tables are repaired
            for _ in range(2):
                repair_serving(everything.where(f"unix_seconds(msg_time) < {BASE + 120}"), topic_frame(spark, missed),
                               jobs[PV_UV].serving.path, jobs[TOP_N].serving.path)
    columns = ["window_end", "video_id", "pv", "uv"]
    got = jobs[PV_UV].serving.read(spark, SERVING_SCHEMAS[PV_UV]).select(*columns)
    closed = replay_counts(topic_frame(spark, [row for lines in files for row in lines])).select("window_end").distinct()
    want = backfill_counts(everything).join(closed, "window_end", "left_semi").select(*columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    ranks = jobs[TOP_N].serving.read(spark, SERVING_SCHEMAS[TOP_N])
    assert sorted((str(r["window_end"]), r["video_id"], r["pv"]) for r in ranks.collect()) == sorted(
        (str(r["window_end"]), r["video_id"], r["pv"]) for r in want.collect())
    # Four batches wrote the windows of eighty seconds: one folder, or two across a border.
    assert len(jobs[PV_UV].serving.read(spark, SERVING_SCHEMAS[PV_UV]).inputFiles()) <= 2


def test_late_rows_are_counted_apart_by_event_day(spark, tmp_path):
    """One file per micro-batch with replays and a restart gives the rows of a single batch, which add up."""
    day = 86400 - BASE % 86400  # seconds from BASE to midnight
    steps = [[(day - 9, 1, "a"), (day - 8, 2, "a")], [(day + 4, 1, "b"), (day - 7, 3, "a")], [(day + 5, 4, "b")],
             [(day - 6, 5, "a"), (day + 6, 1, "a"), (day - 5, 1, None)], [(3 * day + 86400, 1, "c"), (day + 7, 9, "b")]]
    files = _clicks(steps)
    files.insert(3, files[0] + files[2])
    rows = {}
    for name, parts in {"one": [[sum(files, [])]], "many": [files[:3], files[3:]]}.items():
        summary = DailySummaryStream(str(tmp_path / name), delay_seconds=5)
        for part in parts:
            for lines in part:
                frame = spark.createDataFrame([(*r[:2], BASE + r[1], r[3]) for r in lines],
                                              "topic_partition int, msg_offset long, msg_sec long, raw_json string")
                (frame.selectExpr("topic_partition", "msg_offset", "timestamp_seconds(msg_sec) AS msg_time", "raw_json")
                 .coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}-source")))
            stream = topic_stream(spark, str(tmp_path / f"{name}-source"), max_files_per_trigger=1, files="*.parquet")
            summary.start(stream, str(tmp_path / f"{name}-checkpoint"), available_now=True).awaitTermination()
        found = summary.summary(spark).select("event_date", "video_id", "pv", "uv", "late_rows").collect()
        rows[name] = sorted(map(tuple, found), key=str)
    assert rows["one"] == rows["many"]
    by_video = {(r[0], r[1]): r[2:] for r in rows["one"]}
    first, second = sorted({r[0] for r in rows["one"]})[:2]
    assert by_video[first, "a"] == (3, 3, 1) and by_video[first, None] == (0, 0, 1)
    assert by_video[second, "a"] == (1, 1, 0) and by_video[second, "b"][:2] == (2, 2)
    batch = timed_rows(topic_frame(spark, [r for lines in _clicks(steps) for r in lines])).groupBy("event_date", "video_id").count()
    assert {(r[0], r[1]): r[2] for r in batch.collect()} == {key: pv + late for key, (pv, _, late) in by_video.items()}


def test_click_ids_leave_the_watermarked_job(spark, tmp_path):
    source = str(tmp_path / "source")
    for lines in _clicks([[(20 * i, 1, "a"), (20 * i + 1, 2, "a")] for i in range(8)]):
        topic_frame(spark, lines).coalesce(1).write.mode("append").parquet(source)
    query = start_pv_uv_watermarked(topic_stream(spark, source, max_files_per_trigger=1, files="*.parquet"),
                                    str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    assert max(op["numRowsTotal"] for p in query.recentProgress[3:] for op in p["stateOperators"]) <= 4
    assert {len(p["stateOperators"]) for p in query.recentProgress} == {1}  # each click is kept once

"""Serving tables after a recount: stale rows replaced, others kept."""

from test_lateness import BASE, topic_frame, topic_rows

from reelstats.plans.live import refill_pv_uv, refill_top_n, repair_serving
from reelstats.sources.serving import replace_rows


def _rows(frame):
    return sorted((int(r["window_end"].timestamp()) - BASE, *[r[c] for c in frame.columns if c != "window_end"])
                  for r in frame.collect())


def _stale(spark, rows, columns):
    frame = spark.createDataFrame([(BASE + r[0], *r[1:]) for r in rows], f"sec long, {columns}")
    return frame.selectExpr("timestamp_seconds(sec) AS window_end", *[c.split(" ")[0] for c in columns.split(", ")])


def test_recounted_videos_replace_stale_ones(spark, tmp_path):
    path, topic = str(tmp_path / "pv"), topic_frame(spark, topic_rows())
    stale = [(10, "a", 99, 99), (10, "gone", 1, 1), (86410, "a", 7, 7)]
    replace_rows(path, _stale(spark, stale, "video_id string, pv long, uv long"), ["window_end", "video_id"])
    want = [(10, "a", 4, 3), (10, "b", 2, 2), (10, "gone", 1, 1), (20, "a", 1, 1), (20, "b", 1, 1), (20, "c", 1, 1),
            (50, "z", 1, 1), (86410, "a", 7, 7)]
    for _ in range(2):  # a rerun changes nothing
        assert _rows(refill_pv_uv(topic, path)) == want


def test_a_shorter_ranking_leaves_no_old_ranks(spark, tmp_path):
    path, topic = str(tmp_path / "top"), topic_frame(spark, topic_rows())
    stale = [(50, 1, "z", 9), (50, 2, "y", 8), (86410, 1, "a", 7)]
    replace_rows(path, _stale(spark, stale, "rank int, video_id string, pv long"), ["window_end"])
    for _ in range(2):
        got = _rows(refill_top_n(topic, path, n=2).select("window_end", "rank", "video_id", "pv"))
        assert got == [(10, 1, "a", 4), (10, 2, "b", 2), (20, 1, "a", 1), (20, 2, "b", 1), (50, 1, "z", 1),
                       (86410, 1, "a", 7)]


def test_repair_recounts_only_the_windows_of_missed_clicks(spark, tmp_path):
    pv, top, topic = str(tmp_path / "pv"), str(tmp_path / "top"), topic_frame(spark, topic_rows())
    replace_rows(pv, _stale(spark, [(10, "a", 99, 99), (50, "gone", 1, 1)], "video_id string, pv long, uv long"),
                 ["window_end"])
    replace_rows(top, _stale(spark, [(10, 1, "a", 99), (50, 1, "gone", 9), (50, 2, "old", 8)],
                             "rank int, video_id string, pv long"), ["window_end"])
    missed = topic.where("raw_json LIKE '%\"z\"%'")
    for _ in range(2):  # repairing again changes nothing
        counts, ranks = repair_serving(topic, missed, pv, top)
        assert _rows(counts.select("window_end", "video_id", "pv", "uv")) == [(10, "a", 99, 99), (50, "z", 1, 1)]
        assert _rows(ranks.select("window_end", "rank", "video_id", "pv")) == [(10, 1, "a", 99), (50, 1, "z", 1)]


def test_a_busy_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 4).selectExpr("timestamp'2024-05-01 10:00:00' as window_end", "id as video_id", "id as pv")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        table = replace_rows(str(tmp_path / "busy"), rows, ["window_end", "video_id"])
    finally:
        spark.conf.set(size, before)
    assert table.count() == 40_000
    assert len(table.inputFiles()) > 1

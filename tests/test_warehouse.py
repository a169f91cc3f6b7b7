"""Warehouse runs: reruns change nothing, other dates stay, empty days are cleared."""

import json

from pyspark.sql import functions as F

from reelstats.plans.daily import append_records, backfill, erase_users, replace_detail, run_day
from reelstats.sources.warehouse import CatalogWarehouse, Warehouse

DAY1, DAY2 = 1709942400, 1710028800  # 2024-03-09 and 2024-03-10, 00:00 UTC


def _topic(spark, events):
    """Made-up topic records: (offset, message second, payload or None)."""
    rows = [(0, offset, sec, json.dumps(payload) if payload is not None else None)
            for offset, sec, payload in events]
    frame = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_sec long, raw_json string")
    return frame.selectExpr("topic_partition", "msg_offset", "timestamp_seconds(msg_sec) AS msg_time", "raw_json")


def _event(user, video, action, sec):
    return {"user_id": user, "video_id": video, "action": action, "timestamp": sec}


EVENTS = [
    (1, DAY1 + 5, _event(1, "v1", "click", DAY1 + 3)),
    (2, DAY1 + 6, _event(2, "v1", "click", DAY1 + 4)),
    (2, DAY1 + 6, _event(2, "v1", "click", DAY1 + 4)),  # a replayed copy
    (3, DAY1 + 7, _event(2, "v2", "like", DAY1 - 100)),  # event from the day before
    (4, DAY1 + 8, None),
    (5, DAY2 + 1, _event(3, "v3", "share", DAY2)),
]


def _snapshot(wh):
    return {layer: sorted(map(tuple, wh.read(layer).collect()), key=repr)
            for layer in ("raw", "detail", "summary", "top")}


def test_rerun_of_a_day_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    topic = _topic(spark, EVENTS)
    top = [tuple(r) for r in run_day(wh, topic, "2024-03-09").collect()]
    assert top == [("2024-03-09", 1, "v1", 2), ("2024-03-09", 2, "v2", 0)]
    first = _snapshot(wh)
    run_day(wh, topic, "2024-03-09", stop_after="clean")
    run_day(wh, topic, "2024-03-09")
    assert _snapshot(wh) == first
    assert len(first["raw"]) == 4


def test_other_dates_stay_and_empty_dates_clear(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    backfill(wh, _topic(spark, EVENTS))
    assert sorted(r[0] for r in wh.read("summary").select("event_date").distinct().collect()) == \
        ["2024-03-09", "2024-03-10"]
    # Re-land 2024-03-10 with lines that all fail cleaning: its detail is cleared.
    relanded = spark.createDataFrame([("not json", "2024-03-10")], "raw_json string, event_date string")
    replace_detail(wh, relanded)
    detail = wh.read("detail")
    assert detail.where(F.col("event_date") == "2024-03-10").count() == 0
    assert detail.where(F.col("event_date") == "2024-03-09").count() == 3


def test_append_keeps_existing_lines(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).create()
    wh.append("raw", spark.createDataFrame([("x", "2024-03-09"), ("x", "2024-03-09")],
                                           "raw_json string, event_date string"))
    append_records(wh, _topic(spark, EVENTS))
    raw = wh.read("raw")
    assert raw.count() == 7
    assert raw.where(F.col("raw_json").isNull()).count() == 1


def test_rerun_with_no_records_clears_every_layer_of_the_day(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_day(wh, _topic(spark, EVENTS), "2024-03-09")
    run_day(wh, _topic(spark, EVENTS), "2024-03-10")
    nothing = _topic(spark, EVENTS).where(F.lit(False))
    assert run_day(wh, nothing, "2024-03-09").count() == 0
    for layer in ("raw", "detail", "summary", "top"):
        dates = {r[0] for r in wh.read(layer).select("event_date").distinct().collect()}
        assert dates == {"2024-03-10"}, layer


def test_backfill_rerun_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    topic = _topic(spark, EVENTS)
    backfill(wh, topic)
    first = _snapshot(wh)
    backfill(wh, topic)
    assert _snapshot(wh) == first
    assert sorted({r[-1] for r in first["summary"]}) == ["2024-03-09", "2024-03-10"]


def test_named_tables_keep_data_until_they_are_reset(spark, tmp_path):
    wh = CatalogWarehouse(spark, "reelstats_test", str(tmp_path / "tables")).create()
    assert backfill(wh, _topic(spark, EVENTS)) == ["2024-03-09", "2024-03-10"]
    full = _snapshot(wh)
    backfill(wh.create(), _topic(spark, EVENTS))  # creating again and loading again change nothing
    assert _snapshot(wh) == full
    assert len(full["raw"]) == 5 and len(full["detail"]) == 4
    plan = spark.sql("SELECT count(*) FROM reelstats_test.dwd_event_detail WHERE event_date = '2024-03-09'")
    assert len(plan.inputFiles()) < len(wh.read("detail").inputFiles())
    wh.overwrite_dates("top", wh.read("top").limit(0), ["2024-03-10"])  # an empty result clears its date
    assert {r["event_date"] for r in wh.read("top").collect()} == {"2024-03-09"}
    assert _snapshot(wh.reset()) == {layer: [] for layer in full}


def test_users_are_erased_from_every_layer(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    backfill(wh, _topic(spark, EVENTS))
    # Made-up lines that name user 2 in other ways, or only seem to.
    others = ['{"user_id": "2"}', '{"user_id": 2.0}', '{"user_id": "2.0"}', '{"user_id": 22, "x": {"user_id": 2}}', 'user_id 2']
    wh.append("raw", spark.createDataFrame([(line, "2024-03-09") for line in others], "raw_json string, event_date string"))
    untouched = {r["event_date"]: r for r in wh.read("detail").where("event_date = '2024-03-10'").collect()}
    receipt = {(r[0], r[1]): tuple(r)[2:] for r in erase_users(wh, [2]).collect()}
    assert receipt == {
        ("ods_user_behavior", "2024-03-09"): (9, 5, None), ("ods_user_behavior", "2024-03-10"): (1, 1, None),
        ("dwd_event_detail", "2024-03-09"): (3, 1, 1), ("dwd_event_detail", "2024-03-10"): (1, 1, 0),
        ("dws_video_daily", "2024-03-09"): (2, 1, 1), ("dws_video_daily", "2024-03-10"): (1, 1, 0),
        ("ads_hot_videos", "2024-03-09"): (2, 1, 1), ("ads_hot_videos", "2024-03-10"): (1, 1, 0)}
    assert set(others[2:]) <= {r["raw_json"] for r in wh.read("raw").collect()}
    assert {r["event_date"]: r for r in wh.read("detail").where("event_date = '2024-03-10'").collect()} == untouched
    left = _snapshot(wh)
    assert all(before == after for before, after, _ in (tuple(r)[2:] for r in erase_users(wh, [2]).collect()))
    assert _snapshot(wh) == left

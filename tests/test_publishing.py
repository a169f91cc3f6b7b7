"""Readers see all layers of a date change together, or not at all."""

import datetime as dt

import pytest

from reelstats.plans.daily import publish_day, publish_rebuild, run_day
from reelstats.sources.publishing import PublishedWarehouse
from reelstats.sources.topic import topic_kafka_range
from reelstats.sources.warehouse import LAYER_TABLES

DAY1, DAY2 = "2024-03-09", "2024-03-10"
START = 1709942400  # DAY1, 00:00 UTC


def _topic(spark, clicks):
    """Made-up clicks: (day number, user, video)."""
    rows = [(0, i, START + 86400 * day + i, f'{{"user_id":{user},"video_id":"{video}","action":"click","timestamp":{START}}}')
            for i, (day, user, video) in enumerate(clicks)]
    frame = spark.createDataFrame(rows, "topic_partition int, msg_offset long, sec long, raw_json string")
    return frame.selectExpr("topic_partition", "msg_offset", "timestamp_seconds(sec) AS msg_time", "raw_json")


def _seen(published, number=None):
    return {layer: sorted(map(tuple, published.read(layer, number).collect()), key=repr) for layer in LAYER_TABLES}


def test_readers_keep_the_last_complete_run(spark, tmp_path):
    published = PublishedWarehouse(spark, str(tmp_path / "wh"))
    assert _seen(published) == {layer: [] for layer in LAYER_TABLES} and published.number() == 0
    first = _topic(spark, [(0, 1, "v1"), (0, 2, "v1"), (1, 1, "v2")])
    assert [tuple(r) for r in publish_day(published, first, DAY1).collect()] == [(DAY1, 1, "v1", 2)]
    publish_day(published, first, DAY2)
    before = _seen(published)
    assert [len(rows) for rows in before.values()] == [3, 3, 2, 2]

    more = _topic(spark, [(0, 1, "v1"), (0, 2, "v3"), (0, 3, "v3")])
    for stage in ("land", "clean", "summarise", "rank"):  # a run that stops anywhere changes nothing for readers
        run = published.new_run()
        run_day(run, more, DAY1, stop_after=stage)
        assert _seen(published) == before
    number = published.number()
    published.publish(run, [DAY1])
    after = _seen(published)
    assert after["top"] == [("v1", 1, 2, DAY1), ("v2", 1, 1, DAY2), ("v3", 2, 1, DAY1)]
    assert _seen(published, number) == before  # a reader that began earlier can go on with what it saw


def test_dates_without_rows_and_rebuilt_dates(spark, tmp_path):
    published = PublishedWarehouse(spark, str(tmp_path / "wh"))
    topic = _topic(spark, [(0, 1, "v1"), (1, 1, "v2")])
    publish_day(published, topic, DAY1)
    publish_day(published, topic, DAY2)
    before = _seen(published)
    publish_rebuild(published, [DAY1, DAY2])
    assert _seen(published) == before
    publish_day(published, topic.limit(0), DAY1)
    assert {layer: {r[-1] for r in rows} for layer, rows in _seen(published).items()} == {layer: {DAY2} for layer in LAYER_TABLES}
    scanned = published.read_dates("detail", [DAY2]).inputFiles()
    assert scanned and all(f"event_date={DAY2}" in name for name in scanned)


def test_a_date_is_read_from_kafka_between_two_times(spark, monkeypatch):
    """Checks what the Kafka source is asked for; no broker is contacted."""
    from pyspark.sql.readwriter import DataFrameReader

    asked, option = {}, DataFrameReader.option
    rows = spark.createDataFrame([(3, 17, dt.datetime(2024, 3, 9, 1), bytearray(b"{}"))],
                                 "partition int, offset long, timestamp timestamp, value binary")

    def record(self, key, value):
        asked[key] = value
        return option(self, key, value)

    monkeypatch.setattr(DataFrameReader, "option", record)
    monkeypatch.setattr(DataFrameReader, "load", lambda self: rows)
    start = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)
    found = topic_kafka_range(spark, "broker:9092", start, start + dt.timedelta(days=1), "clicks", minPartitions="64")
    assert [(r.topic_partition, r.msg_offset, r.raw_json) for r in found.collect()] == [(3, 17, "{}")]
    assert asked == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "clicks", "minPartitions": "64",
                     "startingTimestamp": "1709942400000", "endingTimestamp": "1710028800000",
                     "startingOffsetsByTimestampStrategy": "latest"}
    with pytest.raises(ValueError):
        topic_kafka_range(spark, "broker:9092", dt.datetime(2024, 3, 9), start)

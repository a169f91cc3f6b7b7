"""Source adapters: Kafka records map onto the topic dump's columns."""

import datetime as dt

from reelstats.sources.topic import day_extract, kafka_records


def test_kafka_columns_map_to_topic_columns(spark):
    # Made-up Kafka source rows: (key, value bytes, topic, partition, offset, timestamp, timestampType).
    rows = [
        (None, bytearray(b'{"user_id":1,"video_id":"v1","action":"click","timestamp":1709942400}'),
         "user-behavior", 3, 17, dt.datetime(2024, 3, 9, 0, 0, 1), 0),
        (None, None, "user-behavior", 3, 18, dt.datetime(2024, 3, 9, 0, 0, 2), 0),
    ]
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    records = kafka_records(spark.createDataFrame(rows, schema))
    assert records.columns == ["topic_partition", "msg_offset", "msg_time", "raw_json"]
    got = [tuple(r) for r in records.orderBy("msg_offset").collect()]
    assert got[0][:2] == (3, 17) and got[0][3].startswith('{"user_id":1')
    assert got[1][3] is None
    assert day_extract(records, "2024-03-09").count() == 2
    assert day_extract(records, "2024-03-10").count() == 0


def test_jdbc_serving_passes_caller_settings(spark, monkeypatch):
    """Checks what the JDBC writer is given; no database is contacted."""
    from pyspark.sql.readwriter import DataFrameWriter

    from reelstats.streaming.live import JdbcServing

    seen = {}

    def fake_jdbc(self, url, table, mode=None, properties=None):
        seen.update(url=url, table=table, properties=properties)

    captured_options = {}
    original_option = DataFrameWriter.option

    def record_option(self, key, value):
        captured_options[key] = value
        return original_option(self, key, value)

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    monkeypatch.setattr(DataFrameWriter, "option", record_option)
    # Made-up connection settings for the test.
    sink = JdbcServing("jdbc:example://serving:8123/db", "video_pv", {"user": "u", "password": "p"},
                       create_options="ENGINE = MergeTree ORDER BY window_end", batch_size=500)
    rows = spark.createDataFrame([(1,)], "n int")
    sink.write(rows, 0)
    assert seen["url"] == "jdbc:example://serving:8123/db" and seen["table"] == "video_pv"
    assert seen["properties"] == {"user": "u", "password": "p"}
    assert captured_options["batchsize"] == 500
    assert captured_options["createTableOptions"] == "ENGINE = MergeTree ORDER BY window_end"

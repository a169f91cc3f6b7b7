"""Only run dates that pass their checks are exported, on lines made up for the test."""

import uuid

from reelstats.plans.reports import export_checked
from reelstats.sources.warehouse import Warehouse

SCHEMA = "raw_json STRING, event_date STRING"


def line(user, action="click"):
    return f'{{"user_id": {user}, "video_id": "a", "action": "{action}", "timestamp": 1709251200}}'


def good(count):
    return [line(user) for user in range(count)]


def export(spark, wh, held, days):
    lines = spark.createDataFrame([(text, day) for day, texts in days.items() for text in texts], SCHEMA)
    rows = {r.event_date: (r.pv, r.uv) for r in export_checked(lines, wh, held).collect()}
    return rows, sorted(map(tuple, spark.read.parquet(held).collect()))


def test_exactly_the_limit_passes_and_held_dates_are_named(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "export"))
    rows, held = export(spark, wh, str(tmp_path / uuid.uuid4().hex), {
        "2024-03-01": good(9) + ["not json"],
        "2024-03-02": good(8) + ["not json", line(1, "view")],
        "2024-03-03": good(9) + [line(0)],
        "2024-03-04": good(5) * 2,
        "2024-03-05": [None, None]})
    assert rows == {"2024-03-01": (9, 9), "2024-03-03": (10, 9)}
    assert held == [("2024-03-02", "rejected_lines"), ("2024-03-04", "repeated_lines"),
                    ("2024-03-05", "rejected_lines"), ("2024-03-05", "repeated_lines")]
    # The first date is landed a second time: its earlier export goes.
    rows, held = export(spark, wh, str(tmp_path / uuid.uuid4().hex), {"2024-03-01": good(9) * 2})
    assert rows == {} and held == [("2024-03-01", "repeated_lines")]
    assert [r.event_date for r in wh.read("summary").collect()] == ["2024-03-03"]

"""Visits, return visits and what follows a click, on small made-up events."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from reelstats.plans import audience

START = datetime(2024, 2, 1, 23, 0, tzinfo=timezone.utc)
SCHEMA = "user_id INT, video_id STRING, action STRING, event_time TIMESTAMP, event_date STRING"


def events(spark, rows):
    """Rows of (user, video, action, seconds after the start or None, run date)."""
    return spark.createDataFrame(
        [(u, v, a, None if s is None else START + timedelta(seconds=s), d) for u, v, a, s, d in rows], SCHEMA)


def test_actions_count_from_the_users_own_first_click(spark):
    detail = events(spark, [
        (1, "v1", "click", 10, "2024-02-01"), (1, "v1", "click", 10, "2024-02-01"),
        (1, "v1", "like", 10, "2024-02-01"),      # same second: counts
        (2, "v1", "like", 5, "2024-02-01"), (2, "v1", "click", 9, "2024-02-01"),  # before the click
        (3, "v1", "share", 50, "2024-02-01"),     # never clicked
        (4, "v1", "click", 7, "2024-02-01"), (4, "v1", "comment", 3, "2024-02-01"),
        (4, "v1", "comment", 8, "2024-02-02"), (4, "v1", "share", None, "2024-02-01"),
        (5, "v2", "like", 8, "2024-02-01"), (5, None, "click", 8, "2024-02-01"),
        (5, "V1", "click", 8, "2024-02-01")])
    found = {r.video_id: tuple(r)[1:] for r in audience.funnel(detail).collect()}
    assert found == {"v1": (3, 1, 1, 0, 2), "V1": (1, 0, 0, 0, 0)}


def test_cohorts_start_at_the_first_active_date(spark):
    detail = events(spark, [
        (1, "a", "like", None, "2024-02-28"), (1, "a", "like", 5, "2024-02-28"), (1, "b", "click", 5, "2024-03-01"),
        (2, "a", "click", 5, "2024-02-28"), (3, "a", "click", 5, "2024-03-01")])
    found = sorted(map(tuple, audience.retention(detail).collect()))
    assert found == [("2024-02-28", 0, 2, 2), ("2024-02-28", 2, 1, 2), ("2024-03-01", 0, 1, 1)]


def test_exactly_the_break_continues_a_visit(spark):
    detail = events(spark, [
        (1, "a", "click", 1, "d"), (1, "a", "click", 1, "d"), (1, None, "like", 1801, "d"),
        (1, "b", "click", 3601, "d"),             # past midnight, still the same visit
        (1, "b", "share", 5402, "d"),             # one second too many
        (1, "b", "share", None, "d"), (2, "b", "share", 5402, "d")])
    found = sorted((r.user_id, int((r.session_start.astimezone(timezone.utc) - START).total_seconds()),
                    int((r.session_end.astimezone(timezone.utc) - START).total_seconds()),
                    r.events, r.clicks, r.videos)
                   for r in audience.sessions(detail).collect())
    assert found == [(1, 1, 3601, 5 - 1, 3, 2), (1, 5402, 5402, 1, 0, 1), (2, 5402, 5402, 1, 0, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_equal_a_walk_through_each_users_events(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randint(1, 4), rng.choice(["a", "b", None]), rng.choice(["click", "like"]), rng.randint(0, 4000), "d")
            for _ in range(120)]
    expected, last = [], {}
    for user, video, action, second, _ in sorted(rows, key=lambda r: (r[0], r[3])):
        if user not in last or second - last[user] > 60:
            expected.append([user, 0, 0, set()])
        last[user] = second
        expected[-1][1] += 1
        expected[-1][2] += action == "click"
        expected[-1][3] |= {video} - {None}
    found = audience.sessions(events(spark, rows), break_seconds=60).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.events, r.clicks, r.videos) for r in found] == [
        (u, n, c, len(v)) for u, n, c, v in expected]


def test_empty_detail_gives_no_rows(spark):
    detail = spark.createDataFrame([], SCHEMA)
    assert not audience.funnel(detail).collect()
    assert not audience.retention(detail).collect()
    assert not audience.sessions(detail).collect()

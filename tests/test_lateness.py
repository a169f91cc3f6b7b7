"""The lateness rule: a hand-made stream with known rows, and a brute-force check."""

import json
import random

from reelstats.operators.lateness import judge_clicks, prefix_max_event
from reelstats.plans.live import late_clicks, live_clicks, rank_windows, replay_counts

BASE = 1704067200

# Made-up stream, in arrival order: (step, seconds after BASE, user, video, action).
STEPS = [
    [(1, 1, "a", "click"), (2, 1, "a", "click"), (9, 2, "a", "click"), (3, 3, "b", "click"),
     (10, 1, "a", "click"), (4, 9, "a", "like")],
    [(14, 2, "b", "click"), (100, 9, "a", "like")],
    [(5, 4, "b", "click")],
    [(15, 3, "c", "click")],
    [(6, 5, "a", "click")],
    [(40, 1, "z", "click")],
]


def topic_rows(steps=STEPS):
    rows, offset = [], 0
    for step, events in enumerate(steps):
        for second, user, video, action in events:
            payload = json.dumps({"user_id": user, "video_id": video, "action": action,
                                  "timestamp": BASE + second})
            rows.append((0, offset, BASE + step * 60 + offset, payload))
            offset += 1
    return rows


def topic_frame(spark, rows):
    frame = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_sec long, raw_json string")
    return frame.selectExpr("topic_partition", "msg_offset", "timestamp_seconds(msg_sec) AS msg_time", "raw_json")


def _as_tuples(frame, columns):
    return sorted(tuple(r[c] if c != "window_end" else int(r[c].timestamp()) - BASE for c in columns)
                  for r in frame.collect())


def test_replay_counts_match_the_worked_stream(spark):
    topic = topic_frame(spark, topic_rows())
    got = _as_tuples(replay_counts(topic), ["window_end", "video_id", "pv", "uv"])
    assert got == [(10, "a", 3, 2), (10, "b", 2, 2), (20, "a", 1, 1), (20, "b", 1, 1), (20, "c", 1, 1)]


def test_replay_top_two(spark):
    topic = topic_frame(spark, topic_rows())
    counts = replay_counts(topic, require_user=False, with_users=False)
    got = _as_tuples(rank_windows(counts, 2), ["window_end", "rank", "video_id", "pv"])
    assert got == [(10, 1, "a", 3), (10, 2, "b", 2), (20, 1, "a", 1), (20, 2, "b", 1)]


def test_late_click_has_its_watermark(spark):
    topic = topic_frame(spark, topic_rows())
    late = late_clicks(topic, slices=3).collect()
    assert len(late) == 1
    row = late[0]
    assert int(row["event_time"].timestamp()) == BASE + 6
    assert int(row["window_end"].timestamp()) == BASE + 10
    assert int(row["watermark"].timestamp()) == BASE + 10


def _simulate(events, width, delay):
    """Per click in arrival order: (late, closed) by the rule, one click at a time."""
    latest = None
    verdicts = []
    for second in events:
        end = (second // width + 1) * width
        verdicts.append(latest is not None and latest >= end + delay)
        latest = second if latest is None else max(latest, second)
    closed = [latest >= (s // width + 1) * width + delay for s in events]
    return list(zip(verdicts, closed))


def test_judge_matches_one_click_at_a_time(spark):
    rng = random.Random(7)
    seconds = [BASE + rng.randint(0, 300) for _ in range(400)]
    for i in range(0, 400, 37):
        seconds[i] = seconds[i] - rng.randint(20, 200)  # stragglers far behind
    events = [(s, rng.randint(1, 5), f"v{rng.randint(1, 4)}", "click") for s in seconds]
    rows = topic_rows([[(s - BASE, u, v, a) for s, u, v, a in events]])
    rows = rows + rows[:25]  # replayed copies of the first records
    topic = topic_frame(spark, rows)
    for width, delay in ((10, 5), (60, 5), (7, 20)):
        judged = judge_clicks(live_clicks(topic), width, delay).collect()
        got = {r["msg_offset"]: (r["late"], r["closed"]) for r in judged}
        want = _simulate(seconds, width, delay)
        assert got == {i: want[i] for i in range(len(seconds))}


def test_judge_without_broadcast(spark, monkeypatch):
    from reelstats.operators import lateness

    monkeypatch.setattr(lateness, "BROADCAST_ROWS", 0)
    rng = random.Random(3)
    seconds = [BASE + rng.randint(0, 120) for _ in range(150)]
    rows = topic_rows([[(s - BASE, 1, "v", "click") for s in seconds]])
    judged = judge_clicks(live_clicks(topic_frame(spark, rows)), 10, 5).collect()
    got = {r["msg_offset"]: (r["late"], r["closed"]) for r in judged}
    want = _simulate(seconds, 10, 5)
    assert got == {i: want[i] for i in range(len(seconds))}


def test_prefix_max_matches_a_scan(spark):
    rng = random.Random(11)
    seconds = [BASE + rng.randint(0, 10_000) for _ in range(500)]
    rows = topic_rows([[(s - BASE, 1, "v", "click") for s in seconds]])
    clicks = live_clicks(topic_frame(spark, rows))
    got = {r["msg_offset"]: r["before_max"] for r in prefix_max_event(clicks, 5).collect()}
    best, want = None, {}
    for i, s in enumerate(seconds):
        want[i] = best
        best = s if best is None else max(best, s)
    assert got == want

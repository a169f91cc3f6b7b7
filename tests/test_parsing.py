"""Typed and coercing parse, cleaning and reject reasons on hand-made lines."""

from pyspark.sql import functions as F

from reelstats.operators.cleaning import clean_lines, drop_reason, live_reject_reason, parse_events, parse_live
from reelstats.functions.events import parse_json_events

# Made-up raw lines covering the dirt the parsers must handle.
LINES = [
    '{"user_id":1,"video_id":"v001","action":"click","timestamp":1704067200}',
    '{"user_id":1,"video_id":"v001","action":"click","timestamp":1704067200}',
    '{"user_id":2,"video_id":7,"action":"like","timestamp":1704067201}',
    '{"video_id":"v001","action":"click","timestamp":1704067202}',
    '{"user_id":null,"video_id":"v001","action":"click","timestamp":1704067203}',
    '{"user_id":"3","video_id":"v001","action":"click","timestamp":1704067204}',
    '{"user_id":4,"video_id":"v001","action":"CLICK","timestamp":1704067205}',
    '{"user_id":5,"action":"click","timestamp":1704067205}',
    '{"user_id":6,"video_id":"v001","action":"click"}',
    'not json',
    '{"user_id":7,"video_id":"v002","action":"click","timestamp":1704153600}',
    '{"user_id":8,"video_id":"v001","action":"share","timestamp":1704067206,"x":1}',
    '{"user_id":12.0,"video_id":true,"action":5,"timestamp":"1704067207"}',
    '{"user_id":3000000000,"video_id":{"a":1},"action":" like","timestamp":1704067207000}',
    '{"user_id":9,"video_id":" V0001 ","action":"comment","timestamp":1704067208.5}',
    '[]',
    '{}',
    None,
]


def _frame(spark):
    rows = [(line, "2024-01-01") for line in LINES]
    return spark.createDataFrame(rows, "raw_json string, event_date string")


def test_typed_parse_keeps_one_row_per_line(spark):
    got = [tuple(r) for r in parse_events(_frame(spark)).collect()]
    assert len(got) == len(LINES)
    assert got[2] == (2, "7", "like", 1704067201, "2024-01-01")
    assert got[5] == (None, "v001", "click", 1704067204, "2024-01-01")
    assert got[8] == (6, "v001", "click", None, "2024-01-01")
    assert got[9] == (None, None, None, None, "2024-01-01")
    assert got[12] == (None, None, "5", None, "2024-01-01")
    assert got[13] == (None, None, " like", 1704067207000, "2024-01-01")
    assert got[14] == (9, " V0001 ", "comment", None, "2024-01-01")
    assert got[15] == got[16] == got[17] == (None, None, None, None, "2024-01-01")


def test_cleaning_keeps_user_and_exact_action(spark):
    detail = clean_lines(_frame(spark)).collect()
    assert len(detail) == 8
    by_user = {}
    for r in detail:
        by_user.setdefault(r["user_id"], []).append(r)
    assert len(by_user[1]) == 2
    assert by_user[5][0]["video_id"] is None
    assert by_user[6][0]["event_time"] is None
    assert by_user[7][0]["event_date"] == "2024-01-01"
    assert str(by_user[7][0]["event_time"]) == "2024-01-02 00:00:00"


def test_drop_reasons_are_ordered(spark):
    parsed = parse_json_events(_frame(spark), keep=["event_date"])
    reasons = [r[0] for r in parsed.select(drop_reason(parsed)).collect()]
    assert reasons[0] is None
    assert reasons[3] == reasons[4] == reasons[5] == "no_user"
    assert reasons[6] == "bad_action"
    assert reasons[9] == reasons[15] == reasons[17] == "malformed"
    assert reasons[16] == "no_user"


def test_coercing_parse_accepts_quoted_integers(spark):
    records = _frame(spark).withColumn("msg_offset", F.monotonically_increasing_id())
    got = {r["raw_json"]: r for r in parse_live(records, keep=["raw_json"], require_user=False).collect()}
    assert got[LINES[5]]["user_id"] == 3
    assert got[LINES[3]]["user_id"] is None
    assert LINES[12] not in got  # boolean video, numeric action
    assert LINES[13] not in got  # object video, millisecond time
    assert LINES[14] not in got  # fractional time
    assert LINES[7] not in got and LINES[8] not in got
    strict = {r["raw_json"] for r in parse_live(records, keep=["raw_json"]).collect()}
    assert LINES[3] not in strict and LINES[5] in strict


def test_live_reject_reasons(spark):
    parsed = parse_json_events(_frame(spark), coerce=True, keep=["raw_json"])
    reasons = {r[0]: r[1] for r in parsed.select("raw_json", live_reject_reason(parsed)).collect()}
    assert reasons[LINES[0]] is None
    assert reasons[LINES[3]] == "bad_user"
    assert reasons[LINES[7]] == "bad_video"
    assert reasons[LINES[8]] == "bad_timestamp"
    assert reasons[LINES[9]] == "malformed"
    assert reasons[LINES[12]] == "bad_video"
    assert reasons[LINES[16]] == "bad_video"


def test_only_one_strict_json_object_is_an_event(spark):
    """Made-up lines that a lenient parser would accept."""
    good = '{"user_id":1,"video_id":1.50,"action":"click","timestamp":5}'
    bad = [good.replace('"', "'"), good.replace("1.50", "NaN"), good + " trailing", good + good, good + "," + good, "[" + good + "]"]
    lines = spark.createDataFrame([(x, "d") for x in [good, good.replace("1.50", "1e3"), *bad]], "raw_json string, event_date string")
    for coerce in (False, True):
        parsed = parse_json_events(lines, coerce=coerce)
        reason = live_reject_reason(parsed) if coerce else drop_reason(parsed)
        got = [tuple(r) for r in parsed.select("user_id", "video_id", reason).collect()]
        assert got == [(1, "1.50", None), (1, "1e3", None)] + [(None, None, "malformed")] * len(bad)


def test_digits_with_a_line_break_are_no_number(spark):
    line = '{"user_id":"5\\n","video_id":"v","action":"click","timestamp":"6\\n"}'
    row = parse_json_events(spark.createDataFrame([(line,)], "raw_json string"), coerce=True).first()
    assert (row["user_id"], row["timestamp"]) == (None, None)


def test_numbers_as_written_beside_nested_and_repeated_fields(spark):
    # Made-up lines: what stands before the arrow is the video, what the parse must give comes after it.
    cases = {
        '1.50,"extra":{"video_id":2.50}': "1.50", '1e3': "1e3", '1e400': "1e400", '-1e999': "-1e999", '-0': "-0",
        '12345678901234567890123.10': "12345678901234567890123.10", '"true","x":1,"x":2': "true",
        '"[a]","x":1,"x":2': "[a]", '"1.50"': "1.50", 'true,"x":1,"x":2': None, '[1]': None,
        '"first","video_id":2.50': "2.50", '"\\"Infinity\\""': '"Infinity"', '7,"extra":{"video_id":"x"}': "7",
    }
    lines = ['{"user_id":1,"action":"click","timestamp":5,"video_id":%s}' % value for value in cases]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, raw_json string")
    for coerce in (False, True):
        got = parse_json_events(frame, coerce=coerce, keep=["i"]).orderBy("i").collect()
        assert [r["video_id"] for r in got] == list(cases.values())
        assert {(r["user_id"], r["action"], r["timestamp"]) for r in got} == {(1, "click", 5)}
    acts = spark.createDataFrame([('{"action":1e400}',), ('{"action":"like","x":1,"x":2}',)], "raw_json string")
    assert [r["action"] for r in parse_json_events(acts, coerce=True).collect()] == [None, "like"]


def test_last_of_repeated_fields_decides_its_kind(spark):
    line = '{"user_id": 1, "video_id": 1.50, "video_id": {"a": 1, "a": 2}, "action": "like", "timestamp": 5}'  # made up
    lines = spark.createDataFrame([(line,)], "raw_json string")
    assert parse_json_events(lines).select("user_id", "video_id", "action").collect() == [(1, None, "like")]

"""Column expressions for behaviour events.

An event is one flat JSON object ``{"user_id", "video_id", "action",
"timestamp"}`` with ``timestamp`` in epoch seconds.  Two parsers exist:

* the *typed* parse of the daily warehouse, which accepts a field only in
  its declared JSON kind (``user_id`` and ``timestamp`` must be JSON
  integers), and
* the *coercing* parse of the live jobs, which also accepts integers sent
  as strings of digits.

Both run as one ``from_json`` pass (Jackson, JVM side).  The line is parsed as
the first of two array elements, so that text after the object is noticed.
``from_json`` renders any JSON value as text when the target
type is a string, so the few values that *look* like a boolean, object,
array or number are re-checked with the variant parser to learn their JSON
kind; every other row skips that second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four valid actions of the detail layer; comparison is exact.
ACTIONS = ("click", "like", "comment", "share")

# Largest epoch second that is still a calendar date (9999-12-31 23:59:59).
MAX_EPOCH_SECOND = 253402300799

TYPED_SCHEMA = "user_id INT, video_id STRING, action STRING, timestamp BIGINT"
TEXT_SCHEMA = "user_id STRING, video_id STRING, action STRING, timestamp STRING"


# What JSON itself allows: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# How ``from_json`` writes numbers beyond the range of a double.
BEYOND = ('"Infinity"', '"-Infinity"')


def _elements(raw: Column, schema: str) -> Column:
    """The line and a null after it, parsed as an array."""
    return F.from_json(F.concat(F.lit("["), raw, F.lit(",null]")), f"array<struct<{_fields_of(schema)}>>", STRICT)


def _fields_of(schema: str) -> str:
    return ", ".join(": ".join(field.split(" ")) for field in schema.split(", "))


def _only_object(elements: Column) -> Column:
    """The line's struct; null unless the line is one JSON object and nothing else."""
    return F.when((F.size(elements) == 2) & F.get(elements, F.lit(1)).isNull(), F.get(elements, F.lit(0)))


def _kind_of_column(raw: Column, field: str) -> Column:
    """JSON kind of ``raw.field`` as Spark names it (BIGINT, STRING, ...)."""
    # Like the text, of the last field of that name: the session lets fields repeat.
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), f"$.{field}", "variant"))


def _number_kind(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def _looks_non_string(text: Column) -> Column:
    """True where ``from_json`` text may stem from a non-string JSON value."""
    return (text.isin("true", "false") | text.startswith("{") | text.startswith("[")
            | text.rlike(r"^-?[0-9]") | text.isin(*BEYOND))


def _as_written(text: Column, raw: Column, field: str, kind: Column) -> Column:
    """Text of a JSON number as the line has it: ``from_json`` rewrites 1.50, 1e3 and 1e400.

    Other objects in the line may hold a field of that name, so a literal counts only
    if its value is that of the text.
    """
    rewritten = (text.rlike(r"^-?[0-9]") & text.rlike(r"[.eE]|^-?0")) | text.isin(*BEYOND)
    value = F.replace(text, F.lit('"'), F.lit("")).try_cast("double")
    literals = F.regexp_extract_all(raw, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    literal = F.try_element_at(F.filter(literals, lambda x: x.try_cast("double") == value), F.lit(-1))
    # One condition within the other: Spark may compute both sides of an "and" for every line.
    return F.when(rewritten, F.when(_number_kind(kind), F.coalesce(literal, text)).otherwise(text)).otherwise(text)


def _string_or_number(text: Column, raw: Column, field: str) -> Column:
    """JSON string as is, JSON number as its text, any other kind null."""
    kind = _kind_of_column(raw, field)
    text = _as_written(text, raw, field, kind)
    checked = F.when((kind == "STRING") | _number_kind(kind), text)
    ambiguous = text.isin("true", "false", *BEYOND) | text.startswith("{") | text.startswith("[")
    return F.when(ambiguous, checked).otherwise(text)


def _string_only(text: Column, raw: Column, field: str) -> Column:
    """JSON string as is; every other kind null."""
    kind = _kind_of_column(raw, field)
    return F.when(_looks_non_string(text), F.when(kind == "STRING", text)).otherwise(text)


def _fields(raw: Column, parsed: Column, coerce: bool) -> list[Column]:
    """The four fields from an already parsed struct column ``parsed``."""
    if coerce:
        uid_text, ts_text = parsed["user_id"], parsed["timestamp"]
        user_id = F.when(uid_text.rlike(r"^-?[0-9]+\z"), uid_text).try_cast("int")
        ts = F.when(ts_text.rlike(r"^[0-9]+\z"), ts_text).try_cast("bigint")
        ts = F.when(ts <= F.lit(MAX_EPOCH_SECOND), ts)
        action = _string_only(parsed["action"], raw, "action")
    else:
        user_id, ts = parsed["user_id"], parsed["timestamp"]
        action = _string_or_number(parsed["action"], raw, "action")
    return [user_id.alias("user_id"),
            _string_or_number(parsed["video_id"], raw, "video_id").alias("video_id"),
            action.alias("action"), ts.alias("timestamp")]


def parse_json_events(frame: DataFrame, coerce: bool = False, raw: str = "raw_json",
                      keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse ``raw`` into ``user_id, video_id, action, timestamp`` columns.

    ``coerce=False`` is the typed parse of the daily warehouse: ``user_id``
    only as a JSON integer within 32-bit range, ``timestamp`` only as a
    JSON integer, ``video_id`` and ``action`` as a JSON string or a JSON
    number's text.

    ``coerce=True`` is the coercing parse of the live jobs: ``user_id`` a
    JSON integer or a string of digits with optional minus, in 32-bit
    range; ``timestamp`` a JSON integer or a string of digits in
    ``0..MAX_EPOCH_SECOND``; ``video_id`` a JSON string or number text;
    ``action`` a JSON string only.

    Either way a field of another kind, JSON null or absent is null, text
    that is not a JSON object gives all nulls, and nothing is trimmed or
    case-folded.  The JSON is parsed once per line into a struct column,
    and the fields are taken from it in a second projection.  The raw text and the
    parsed struct stay as ``_raw`` and ``_parsed`` for callers that
    classify rejects; drop them otherwise.
    """
    schema = TEXT_SCHEMA if coerce else TYPED_SCHEMA
    # Exploding a one-element array makes the parsed struct a generated
    # column: filters on the fields then stay above the parse instead of
    # being pushed below it as further copies of the parse.
    once = F.explode(F.array(_elements(F.col(raw), schema)))
    parsed = frame.select(*keep, F.col(raw).alias("_raw"), once.alias("_elements"))
    parsed = parsed.select(*keep, "_raw", _only_object(F.col("_elements")).alias("_parsed"))
    # The fields likewise: each is checked once, however often it is filtered and used.
    fields = F.struct(*_fields(F.col("_raw"), F.col("_parsed"), coerce))
    parsed = parsed.select(*keep, "_raw", "_parsed", F.explode(F.array(fields)).alias("_fields"))
    return parsed.select(*keep, "_fields.*", "_raw", "_parsed")


def user_text(raw: Column) -> tuple[Column, Column]:
    """The text of a line's ``user_id``, null unless the line is one JSON object, and whether it is a number."""
    return _only_object(_elements(raw, "user_id STRING"))["user_id"], _number_kind(_kind_of_column(raw, "user_id"))


def parse_typed(raw: Column) -> Column:
    """Typed parse as one struct column (see :func:`parse_json_events`).

    Prefer :func:`parse_json_events` on large inputs: it parses each line
    once, where the fields of this struct may each repeat the parse.
    """
    return F.struct(*_fields(raw, _only_object(_elements(raw, TYPED_SCHEMA)), coerce=False))


def parse_coerced(raw: Column) -> Column:
    """Coercing parse as one struct column (see :func:`parse_json_events`)."""
    return F.struct(*_fields(raw, _only_object(_elements(raw, TEXT_SCHEMA)), coerce=True))


def seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null outside the calendar range."""
    return F.when(seconds.between(0, MAX_EPOCH_SECOND), F.timestamp_seconds(seconds))


def utc_date(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp in UTC; null after 9999-12-31."""
    day_us = F.lit(86_400_000_000)
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(((micros - F.pmod(micros, day_us)) / day_us).cast("int"))
    return F.when(micros < F.lit(253402300800_000_000), day.cast("string"))


def valid_action(action: Column, actions=ACTIONS) -> Column:
    return action.isin(*actions)


def window_end(ts: Column, width_seconds: int) -> Column:
    """End of the epoch-aligned tumbling window ``[s, s + width)`` holding ``ts``.

    Computed on epoch microseconds so that far-future times keep their own
    windows instead of overflowing the window generator.
    """
    width_us = F.lit(int(width_seconds) * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width_us) + width_us)


def window_index(seconds: Column, width_seconds: int) -> Column:
    """Index ``floor(seconds / width)`` of the window holding an epoch second."""
    width = F.lit(int(width_seconds)).cast("long")
    return ((seconds - F.pmod(seconds, width)) / width).cast("long")

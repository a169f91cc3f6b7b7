-- Every topic record cleaned once like the daily run, under its message date.
WITH rec AS (
  SELECT DISTINCT topic_partition, msg_offset, msg_time, raw_json FROM behavior_topic
), src AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j FROM rec
), parsed AS (
  SELECT topic_partition, msg_offset, strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS event_date,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(j, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.video_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.video_id') END AS video_id,
    CASE WHEN json_type(j, '$.action') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.action') END AS action,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS ts
  FROM src
)
SELECT topic_partition, msg_offset, user_id, video_id, action, ts AS event_ts,
       CASE WHEN ts BETWEEN 0 AND 253402300799 THEN make_timestamp(ts * 1000000) END AS event_time,
       event_date
FROM parsed
WHERE user_id IS NOT NULL AND action IN ('click', 'like', 'comment', 'share')

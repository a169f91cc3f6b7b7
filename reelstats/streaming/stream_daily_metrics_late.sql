-- Per event day and video, actions in time and rows that came after an event 5 s or more into a later day.
WITH rec AS (
  SELECT DISTINCT topic_partition, msg_offset, msg_time, raw_json FROM behavior_topic
), src AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM rec
), detail AS (
  SELECT topic_partition, msg_offset, msg_time,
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
), kept AS (
  SELECT * FROM detail
  WHERE user_id IS NOT NULL AND action IN ('click', 'like', 'comment', 'share') AND ts BETWEEN 0 AND 253402300799
), judged AS (
  SELECT *, coalesce(max(ts) OVER (ORDER BY msg_time, topic_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     >= (ts // 86400 + 1) * 86400 + 5, false) AS late
  FROM kept
)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS event_date, video_id,
       count(*) FILTER (WHERE action = 'click' AND NOT late) AS pv,
       count(DISTINCT user_id) FILTER (WHERE NOT late) AS uv,
       count(*) FILTER (WHERE action = 'like' AND NOT late) AS like_count,
       count(*) FILTER (WHERE action = 'comment' AND NOT late) AS comment_count,
       count(*) FILTER (WHERE action = 'share' AND NOT late) AS share_count,
       count(*) FILTER (WHERE late) AS late_rows
FROM judged
GROUP BY ALL

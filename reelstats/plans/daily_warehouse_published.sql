-- Every date of the topic, by message time: records cleaned, videos ranked by clicks.
WITH rec AS (
  SELECT DISTINCT topic_partition, msg_offset, raw_json,
                  strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS run_date FROM behavior_topic
), src AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j FROM rec
), detail AS (
  SELECT run_date,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(j, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.video_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.video_id') END AS video_id,
    CASE WHEN json_type(j, '$.action') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.action') END AS action
  FROM src
), daily AS (
  SELECT run_date, video_id, count(*) FILTER (WHERE action = 'click') AS pv
  FROM detail
  WHERE user_id IS NOT NULL AND action IN ('click', 'like', 'comment', 'share')
  GROUP BY run_date, video_id
), ranked AS (
  SELECT run_date, video_id, pv, row_number() OVER (PARTITION BY run_date ORDER BY pv DESC, video_id ASC NULLS LAST) AS rnk FROM daily
)
SELECT run_date AS event_date, CAST(rnk AS INTEGER) AS rank, video_id, pv FROM ranked WHERE rnk <= 10

-- Top 10 per landed run date, rebuilt from the raw layer.
WITH src AS (
  SELECT raw_json, event_date,
         CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM ods_behavior
), detail AS (
  SELECT event_date,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(j, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.video_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.video_id') END AS video_id,
    CASE WHEN json_type(j, '$.action') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.action') END AS action
  FROM src
), daily AS (
  SELECT event_date, video_id, count(*) FILTER (WHERE action = 'click') AS pv
  FROM detail
  WHERE user_id IS NOT NULL AND action IN ('click', 'like', 'comment', 'share')
  GROUP BY event_date, video_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id ASC NULLS LAST) AS rnk
  FROM daily
)
SELECT event_date, CAST(rnk AS INTEGER) AS rank, video_id, pv FROM ranked WHERE rnk <= 10

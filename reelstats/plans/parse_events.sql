-- Typed parse of every landed raw line: a field counts only in its JSON kind.
WITH src AS (
  SELECT raw_json, event_date,
         CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM ods_behavior
)
SELECT
  CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(j, '$.user_id') AS INTEGER) END AS user_id,
  CASE WHEN json_type(j, '$.video_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(j, '$.video_id') END AS video_id,
  CASE WHEN json_type(j, '$.action') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(j, '$.action') END AS action,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp",
  event_date
FROM src

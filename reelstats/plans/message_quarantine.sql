-- Topic records the daily cleaning drops, once each, with the first reason.
WITH rec AS (
  SELECT DISTINCT topic_partition, msg_offset, raw_json FROM behavior_topic
), src AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM rec
), parsed AS (
  SELECT topic_partition, msg_offset, raw_json, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(j, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.action') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.action') END AS action
  FROM src
), classed AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN user_id IS NULL THEN 'no_user'
         WHEN action IS NULL OR action NOT IN ('click', 'like', 'comment', 'share') THEN 'bad_action'
    END AS reason
  FROM parsed
)
SELECT topic_partition, msg_offset, reason, raw_json FROM classed WHERE reason IS NOT NULL

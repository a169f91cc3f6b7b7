-- Topic records the live PV/UV parse cannot use, with the first failing reason.
WITH rec AS (
  SELECT DISTINCT topic_partition, msg_offset, msg_time, raw_json FROM behavior_topic
), src AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j FROM rec
), typed AS (
  SELECT *,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.user_id') AS BIGINT)
         WHEN json_type(j, '$.user_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.user_id'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) END AS uid,
    CASE WHEN json_type(j, '$.video_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.video_id') END AS video_id,
    CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END AS action,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT)
         WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts_any
  FROM src
), parsed AS (
  SELECT topic_partition, msg_offset, msg_time, raw_json, j IS NOT NULL AS is_object,
         CASE WHEN uid BETWEEN -2147483648 AND 2147483647 THEN CAST(uid AS INTEGER) END AS user_id,
         video_id, action,
         CASE WHEN ts_any BETWEEN 0 AND 253402300799 THEN ts_any END AS ts
  FROM typed
)
SELECT topic_partition, msg_offset,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN video_id IS NULL THEN 'bad_video'
            WHEN action IS NULL THEN 'bad_action'
            WHEN ts IS NULL THEN 'bad_timestamp'
            ELSE 'bad_user' END AS reason,
       raw_json
FROM parsed
WHERE NOT is_object OR video_id IS NULL OR action IS NULL OR ts IS NULL OR user_id IS NULL

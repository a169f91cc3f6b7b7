-- Per-video summary of the landed run dates with at most 10 % rejected and 10 % repeated lines.
WITH src AS (
  SELECT raw_json, event_date,
         CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM ods_behavior
), parsed AS (
  SELECT raw_json, event_date, j IS NOT NULL AS is_object,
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
), classed AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN user_id IS NULL THEN 'no_user'
         WHEN action IS NULL OR action NOT IN ('click', 'like', 'comment', 'share') THEN 'bad_action'
         ELSE 'detail' END AS cls,
    CASE WHEN ts BETWEEN 0 AND 253402300799 THEN make_timestamp(ts * 1000000) END AS event_time
  FROM parsed
), classes AS (
  SELECT event_date,
         count(*) AS raw_rows,
         count(*) FILTER (WHERE cls = 'malformed') AS malformed,
         count(*) FILTER (WHERE cls = 'no_user') AS no_user,
         count(*) FILTER (WHERE cls = 'bad_action') AS bad_action,
         count(*) FILTER (WHERE cls = 'detail') AS detail_rows,
         count(*) FILTER (WHERE cls = 'detail' AND video_id IS NULL) AS null_video,
         count(*) FILTER (WHERE cls = 'detail' AND event_time IS NULL) AS null_time,
         count(*) FILTER (WHERE cls = 'detail' AND event_time IS NOT NULL
                          AND strftime(event_time, '%Y-%m-%d') <> event_date) AS other_day
  FROM classed GROUP BY event_date
), texts AS (
  SELECT event_date, count(*) - count(DISTINCT coalesce(raw_json, chr(0) || 'null')) AS repeated_lines
  FROM ods_behavior GROUP BY event_date
), passing AS (
  SELECT event_date FROM classes JOIN texts USING (event_date)
  WHERE 10 * (malformed + no_user + bad_action) <= raw_rows AND 10 * repeated_lines <= raw_rows
)
SELECT event_date, video_id,
       count(*) FILTER (WHERE action = 'click') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE action = 'like') AS like_count,
       count(*) FILTER (WHERE action = 'comment') AS comment_count,
       count(*) FILTER (WHERE action = 'share') AS share_count
FROM classed JOIN passing USING (event_date)
WHERE cls = 'detail'
GROUP BY event_date, video_id

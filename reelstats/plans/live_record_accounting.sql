-- Per date of message time: what the live PV/UV job makes of each topic record.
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
), kept AS (
  SELECT *, video_id IS NOT NULL AND action IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AS usable
  FROM parsed
), judged AS (
  SELECT *, usable AND action = 'click' AS is_click, (ts // 10 + 1) * 10 + 5 AS closes,
         max(ts) FILTER (usable AND action = 'click') OVER (
             ORDER BY msg_time, topic_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max,
         max(ts) FILTER (usable AND action = 'click') OVER () AS last_max
  FROM kept
), fates AS (
  SELECT strftime(msg_time, '%Y-%m-%d') AS msg_date,
         CASE WHEN NOT usable THEN 'rejected' WHEN NOT is_click THEN 'other' WHEN before_max >= closes THEN 'late'
              WHEN last_max >= closes THEN 'counted' ELSE 'open' END AS fate
  FROM judged
), deliveries AS (
  SELECT strftime(msg_time, '%Y-%m-%d') AS msg_date, count(*) AS deliveries FROM behavior_topic GROUP BY 1
)
SELECT msg_date, any_value(deliveries) AS deliveries, count(*) AS records,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'other') AS other_actions,
       count(*) FILTER (fate = 'late') AS late_clicks, count(*) FILTER (fate = 'counted') AS counted_clicks,
       count(*) FILTER (fate = 'open') AS open_clicks
FROM fates JOIN deliveries USING (msg_date)
GROUP BY msg_date

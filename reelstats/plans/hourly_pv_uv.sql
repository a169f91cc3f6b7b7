-- Clicks and exact distinct clickers per video and UTC hour of event time.
WITH clicks AS (
  SELECT video_id, user_id, epoch_us(event_time) AS us
  FROM event_detail
  WHERE action = 'click' AND video_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT make_timestamp(us - (((us % 3600000000) + 3600000000) % 3600000000) + 3600000000) AS hour_end,
       video_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM clicks GROUP BY 1, 2

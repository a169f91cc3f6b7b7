-- Per video and 10-second window: rows of each action and distinct users.
WITH rows_ AS (
  SELECT video_id, user_id, action, epoch_us(event_time) AS us
  FROM event_detail
  WHERE video_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT make_timestamp(us - (((us % 10000000) + 10000000) % 10000000) + 10000000) AS window_end, video_id,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'comment') AS comments,
       count(*) FILTER (WHERE action = 'share') AS shares,
       count(DISTINCT user_id) AS users
FROM rows_ GROUP BY 1, 2

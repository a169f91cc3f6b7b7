-- The ten videos that most users click right after each video.
WITH clicks AS (
  SELECT DISTINCT user_id, event_time, video_id FROM event_detail
  WHERE action = 'click' AND video_id IS NOT NULL AND epoch_us(event_time) < 253402300800000000
), steps AS (
  SELECT user_id, video_id, lead(video_id) OVER (PARTITION BY user_id ORDER BY event_time, video_id) AS next_video_id
  FROM clicks
), users AS (
  SELECT video_id, next_video_id, count(DISTINCT user_id) AS users FROM steps
  WHERE next_video_id != video_id GROUP BY ALL
)
SELECT video_id, CAST(row_number() OVER (PARTITION BY video_id ORDER BY users DESC, next_video_id) AS INTEGER) AS rank,
       next_video_id, users
FROM users QUALIFY rank <= 10

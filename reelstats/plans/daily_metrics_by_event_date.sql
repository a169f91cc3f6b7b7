-- Per UTC day of the event's own time and video: action counts and exact users.
SELECT strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS event_date, video_id,
       count(*) FILTER (WHERE action = 'click') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE action = 'like') AS like_count,
       count(*) FILTER (WHERE action = 'comment') AS comment_count,
       count(*) FILTER (WHERE action = 'share') AS share_count
FROM event_detail
WHERE event_time IS NOT NULL AND event_time < TIMESTAMPTZ '10000-01-01 00:00:00+00'
GROUP BY 1, 2

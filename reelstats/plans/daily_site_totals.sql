-- Whole-site totals per run date, with rows lacking a video or dated elsewhere.
SELECT event_date,
       count(*) AS events,
       count(*) FILTER (WHERE action = 'click') AS pv,
       count(*) FILTER (WHERE action = 'like') AS like_count,
       count(*) FILTER (WHERE action = 'comment') AS comment_count,
       count(*) FILTER (WHERE action = 'share') AS share_count,
       count(DISTINCT user_id) AS users,
       count(DISTINCT video_id) AS videos,
       count(*) FILTER (WHERE video_id IS NULL) AS null_video_rows,
       count(*) FILTER (WHERE event_time IS NOT NULL AND (
              event_time >= TIMESTAMPTZ '10000-01-01 00:00:00+00'
              OR strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d') <> event_date)) AS other_day_rows
FROM event_detail
GROUP BY event_date

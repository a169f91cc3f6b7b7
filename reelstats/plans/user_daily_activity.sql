-- Per run date and user: events, clicks and distinct non-null videos touched.
SELECT event_date, user_id, count(*) AS events,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(DISTINCT video_id) AS videos
FROM event_detail
GROUP BY event_date, user_id

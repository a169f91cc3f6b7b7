WITH events AS (
    SELECT user_id, video_id, action, event_time,
           lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
    FROM event_detail
    WHERE event_time < TIMESTAMP '9999-12-31 00:00:00' + INTERVAL 1 DAY
), numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR event_time - before > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM events
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (action = 'click') AS clicks, count(DISTINCT video_id) AS videos
FROM numbered
GROUP BY user_id, visit

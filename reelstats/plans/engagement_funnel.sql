WITH events AS (
    SELECT video_id, user_id, action, event_time FROM event_detail
    WHERE video_id IS NOT NULL AND event_time IS NOT NULL
), first_click AS (
    SELECT video_id, user_id, min(event_time) AS clicked FROM events WHERE action = 'click' GROUP BY ALL
), followed AS (
    SELECT DISTINCT e.video_id, e.user_id, e.action
    FROM events e JOIN first_click c USING (video_id, user_id)
    WHERE e.event_time >= c.clicked
)
SELECT video_id,
       count(DISTINCT user_id) AS clickers,
       count(DISTINCT user_id) FILTER (action = 'like') AS likers,
       count(DISTINCT user_id) FILTER (action = 'comment') AS commenters,
       count(DISTINCT user_id) FILTER (action = 'share') AS sharers,
       count(DISTINCT user_id) FILTER (action <> 'click') AS engaged
FROM followed
GROUP BY video_id

-- Per run date and video: action counts and exact distinct users.
SELECT event_date, video_id,
       count(*) FILTER (WHERE action = 'click') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE action = 'like') AS like_count,
       count(*) FILTER (WHERE action = 'comment') AS comment_count,
       count(*) FILTER (WHERE action = 'share') AS share_count
FROM event_detail
GROUP BY event_date, video_id

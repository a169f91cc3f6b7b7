-- Per run date and clicked video: likes, comments and shares per click.
WITH daily AS (
  SELECT event_date, video_id,
         count(*) FILTER (WHERE action = 'click') AS pv,
         count(DISTINCT user_id) AS uv,
         count(*) FILTER (WHERE action = 'like') AS like_count,
         count(*) FILTER (WHERE action = 'comment') AS comment_count,
         count(*) FILTER (WHERE action = 'share') AS share_count
  FROM event_detail GROUP BY event_date, video_id
)
SELECT event_date, video_id, pv, uv,
       like_count / pv AS like_rate, comment_count / pv AS comment_rate, share_count / pv AS share_rate
FROM daily WHERE pv > 0

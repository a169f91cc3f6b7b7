-- The ten most-clicked videos of each run date.
WITH daily AS (
  SELECT event_date, video_id, count(*) FILTER (WHERE action = 'click') AS pv
  FROM event_detail GROUP BY event_date, video_id
), ranked AS (
  SELECT event_date, video_id, pv,
         row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id ASC NULLS LAST) AS rnk
  FROM daily
)
SELECT event_date, CAST(rnk AS INTEGER) AS rank, video_id, pv FROM ranked WHERE rnk <= 10

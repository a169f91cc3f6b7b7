-- The five most-clicked videos of every 10-second event-time window.
WITH clicks AS (
  SELECT video_id, epoch_us(event_time) AS us
  FROM event_detail
  WHERE action = 'click' AND video_id IS NOT NULL AND event_time IS NOT NULL
), counts AS (
  SELECT make_timestamp(us - (((us % 10000000) + 10000000) % 10000000) + 10000000) AS window_end,
         video_id, count(*) AS pv
  FROM clicks GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY pv DESC, video_id ASC) AS rnk FROM counts
)
SELECT window_end, CAST(rnk AS INTEGER) AS rank, video_id, pv FROM ranked WHERE rnk <= 5

-- Per video over all daily top-10 lists: days present, best rank, first date, clicks.
WITH daily AS (
  SELECT event_date, video_id, count(*) FILTER (WHERE action = 'click') AS pv
  FROM event_detail GROUP BY event_date, video_id
), ranked AS (
  SELECT event_date, video_id, pv,
         row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id ASC NULLS LAST) AS rnk
  FROM daily
)
SELECT video_id, count(*) AS days_in_top, CAST(min(rnk) AS INTEGER) AS best_rank,
       min(event_date) AS first_date, CAST(sum(pv) AS BIGINT) AS top_pv
FROM ranked WHERE rnk <= 10
GROUP BY video_id

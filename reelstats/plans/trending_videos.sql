-- Ten videos a run date whose clicks exceed their average of the seven dates before the most.
WITH pv AS (
  SELECT CAST(event_date AS DATE) AS d, event_date, video_id, count(*) AS pv FROM event_detail
  WHERE action = 'click' AND video_id IS NOT NULL GROUP BY ALL
), grown AS (
  SELECT a.event_date, a.video_id, a.pv, coalesce(sum(b.pv), 0)::BIGINT AS week_pv
  FROM pv a LEFT JOIN pv b ON a.video_id = b.video_id AND b.d BETWEEN a.d - 7 AND a.d - 1
  WHERE a.d >= (SELECT min(CAST(event_date AS DATE)) FROM event_detail) + 7
  GROUP BY a.event_date, a.video_id, a.pv
)
SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY 7 * pv - week_pv DESC, video_id) AS INTEGER) AS rank,
       video_id, pv, week_pv, (7 * pv - week_pv) / 7.0::DOUBLE AS gain
FROM grown WHERE 7 * pv > week_pv
QUALIFY rank <= 10

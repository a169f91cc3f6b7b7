-- Distinct users of each run date, and of the 7 and 28 dates that end with it.
WITH days AS (SELECT DISTINCT event_date FROM event_detail)
SELECT days.event_date,
       count(DISTINCT user_id) FILTER (WHERE e.event_date = days.event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE CAST(e.event_date AS DATE) > CAST(days.event_date AS DATE) - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users
FROM days JOIN event_detail e
  ON CAST(e.event_date AS DATE) BETWEEN CAST(days.event_date AS DATE) - 27 AND CAST(days.event_date AS DATE)
GROUP BY days.event_date

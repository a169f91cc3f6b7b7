WITH cohorts AS (
    SELECT user_id, min(event_date) AS cohort_date FROM event_detail GROUP BY user_id
), sizes AS (
    SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date
)
SELECT c.cohort_date,
       CAST(date_diff('day', CAST(c.cohort_date AS DATE), CAST(d.event_date AS DATE)) AS INTEGER) AS days_since,
       count(DISTINCT d.user_id) AS users,
       any_value(s.cohort_users) AS cohort_users
FROM event_detail d JOIN cohorts c USING (user_id) JOIN sizes s ON s.cohort_date = c.cohort_date
GROUP BY 1, 2

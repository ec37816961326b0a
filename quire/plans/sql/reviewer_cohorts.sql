-- Users of each first-review month with a review k months later.
SELECT CAST(u.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', u.cohort_month, m.month_start) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_users
FROM (SELECT DISTINCT user_id, month_start FROM dated_reviews) m
JOIN (SELECT user_id, min(month_start) AS cohort_month FROM dated_reviews GROUP BY user_id) u
  ON u.user_id = m.user_id
GROUP BY u.cohort_month, m.month_start

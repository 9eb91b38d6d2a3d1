-- uses: events
, active AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', event_time))::DATE AS month FROM view_ratings WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS first_month FROM active GROUP BY user_id),
counts AS (
  SELECT first_month, datediff('month', first_month, month)::INTEGER AS months_later, count(*) AS active_viewers
  FROM active JOIN firsts USING (user_id) GROUP BY ALL
)
SELECT c.first_month, c.months_later, c.active_viewers, t.active_viewers AS all_viewers, c.active_viewers / t.active_viewers AS retention
FROM counts c JOIN counts t ON t.first_month = c.first_month AND t.months_later = 0

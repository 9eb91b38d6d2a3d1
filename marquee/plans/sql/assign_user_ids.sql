-- uses: events
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_index
FROM (SELECT DISTINCT user_id FROM view_ratings WHERE user_id IS NOT NULL)

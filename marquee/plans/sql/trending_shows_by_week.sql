-- uses: events
, weekly AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week, show_id, count(*) AS views
  FROM ev WHERE show_id IS NOT NULL GROUP BY 1, 2
), grown AS (
  SELECT a.week, a.show_id, a.views, a.views - coalesce(b.views, 0) AS growth
  FROM weekly a LEFT JOIN weekly b ON b.show_id = a.show_id AND b.week = a.week - 7
)
SELECT week, position, show_id, views, growth FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY growth DESC, views DESC, show_id) AS INTEGER) AS position
  FROM grown WHERE growth > 0
) WHERE position <= 10

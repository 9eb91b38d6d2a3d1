-- uses: events
, steps AS (
  SELECT show_id, lead(show_id) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS next_show_id
  FROM ev WHERE user_id IS NOT NULL AND show_id IS NOT NULL
), counted AS (
  SELECT show_id, next_show_id, count(*) AS steps FROM steps WHERE show_id <> next_show_id GROUP BY 1, 2
)
SELECT show_id, position, next_show_id, steps FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY show_id ORDER BY steps DESC, next_show_id) AS INTEGER) AS position
  FROM counted
) WHERE position <= 10

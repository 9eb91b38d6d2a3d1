-- uses: events
SELECT show_id, viewers, views,
  CAST(row_number() OVER (ORDER BY viewers DESC, views DESC, show_id ASC) AS INTEGER) AS position
FROM (SELECT show_id, count(DISTINCT user_id) AS viewers, count(*) AS views FROM ev
      WHERE show_id IS NOT NULL GROUP BY show_id)

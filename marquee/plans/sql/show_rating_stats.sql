-- uses: events
SELECT show_id, count(*) AS views, count(*) FILTER (WHERE _valid) AS rated,
  avg(rating) FILTER (WHERE _valid) AS mean_rating, min(rating) FILTER (WHERE _valid) AS min_rating,
  max(rating) FILTER (WHERE _valid) AS max_rating
FROM valid WHERE show_id IS NOT NULL GROUP BY show_id

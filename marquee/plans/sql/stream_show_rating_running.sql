-- uses: events
SELECT show_id, count(*) AS ratings, avg(rating) AS mean_rating
FROM valid WHERE _valid AND show_id IS NOT NULL GROUP BY show_id

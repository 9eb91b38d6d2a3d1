SELECT tconst, count(*) AS rating_rows
FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
GROUP BY tconst

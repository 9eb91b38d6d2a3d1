SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, titleType, count(*) AS rated_rows,
  avg(CAST(averageRating AS DOUBLE)) AS mean_rating, sum(CAST(numVotes AS BIGINT)) AS total_votes
FROM rated WHERE startYear IS NOT NULL GROUP BY 1, 2

SELECT release_year, position, title, recommend_score, genres FROM (
  SELECT release_year, title, recommend_score, genres,
    CAST(row_number() OVER (PARTITION BY release_year ORDER BY recommend_score DESC NULLS LAST,
      title ASC NULLS LAST, averageRating ASC NULLS LAST, numVotes ASC NULLS LAST,
      rating ASC NULLS LAST, duration ASC NULLS LAST, genres ASC NULLS LAST,
      listed_in ASC NULLS LAST) AS INTEGER) AS position
  FROM ranked WHERE release_year IS NOT NULL
) WHERE position <= 10

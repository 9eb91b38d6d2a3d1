SELECT category, position, title, recommend_score, release_year, genres FROM (
  SELECT category, title, recommend_score, release_year, genres,
    CAST(row_number() OVER (PARTITION BY category ORDER BY recommend_score DESC NULLS LAST,
      title ASC NULLS LAST, averageRating ASC NULLS LAST, numVotes ASC NULLS LAST,
      release_year ASC NULLS LAST, rating ASC NULLS LAST, duration ASC NULLS LAST,
      genres ASC NULLS LAST) AS INTEGER) AS position
  FROM ranked_categories
) WHERE position <= 10

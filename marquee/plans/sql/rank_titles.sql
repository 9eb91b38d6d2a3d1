SELECT title, averageRating, numVotes, recommend_score, release_year, rating, duration, genres, listed_in
FROM ranked
ORDER BY recommend_score DESC NULLS LAST, title ASC NULLS LAST, averageRating ASC NULLS LAST,
  numVotes ASC NULLS LAST, release_year ASC NULLS LAST, rating ASC NULLS LAST,
  duration ASC NULLS LAST, genres ASC NULLS LAST, listed_in ASC NULLS LAST

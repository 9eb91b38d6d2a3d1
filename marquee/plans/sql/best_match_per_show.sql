, pairs AS (
  SELECT c.show_id, c.title, c.release_year, r.tconst, r.primaryTitle AS primary_title, r.startYear AS start_year,
    abs(r.startYear::BIGINT - c.release_year) AS year_gap, r.averageRating, r.numVotes,
    CASE WHEN r.averageRating IS NOT NULL AND r.numVotes >= 0 THEN r.averageRating::DOUBLE + ln(r.numVotes::BIGINT + 1) END AS recommend_score,
    count(DISTINCT r.tconst) OVER (PARTITION BY c.show_id) AS candidates,
    row_number() OVER (
      PARTITION BY c.show_id ORDER BY abs(r.startYear::BIGINT - c.release_year) NULLS LAST, r.numVotes DESC NULLS LAST, r.averageRating DESC NULLS LAST, r.tconst
    ) AS place
  FROM rated r JOIN catalog c ON r._norm = c._norm WHERE c.show_id IS NOT NULL
)
SELECT * EXCLUDE (place) FROM pairs WHERE place = 1

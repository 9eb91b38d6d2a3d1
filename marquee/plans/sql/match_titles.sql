SELECT DISTINCT b.tconst, c.show_id, b._norm AS normalized_title,
  b.startYear AS start_year, c.release_year
FROM basics b JOIN catalog c ON b._norm = c._norm

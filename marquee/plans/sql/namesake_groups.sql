SELECT _norm AS normalized_title, count(DISTINCT tconst) AS title_count,
  min(startYear) AS first_year, max(startYear) AS last_year
FROM basics GROUP BY 1 HAVING count(DISTINCT tconst) >= 2

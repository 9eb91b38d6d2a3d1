-- Cleaned title tables as the cleaning jobs produce them (a prefix shared by the title queries).
-- A raw field is missing when NULL, the two characters \N or empty; whole numbers are ASCII
-- digits with an optional sign and surrounding white space; dates read "September 25, 2021".
-- _norm is the match key: full Unicode lower-casing (a word-final capital sigma becomes the final
-- form, a dotted capital I keeps its dot), then outer U+0020 spaces removed.
WITH
basics AS (
  SELECT tconst, titleType, primaryTitle,
    CASE WHEN regexp_full_match(startYear, '[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*')
         THEN TRY_CAST(trim(startYear, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER)
    END AS startYear,
    genres,
    trim(lower(replace(regexp_replace(primaryTitle, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS _norm
  FROM title_basics
  WHERE coalesce(tconst NOT IN ('\N', ''), false) AND coalesce(titleType NOT IN ('\N', ''), false)
    AND coalesce(primaryTitle NOT IN ('\N', ''), false) AND coalesce(startYear NOT IN ('\N', ''), false)
    AND coalesce(genres NOT IN ('\N', ''), false)
),
ratings AS (
  SELECT tconst,
    CASE WHEN regexp_full_match(averageRating, '[ \t\n\r\x0b\x0c]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0b\x0c]*')
         THEN TRY_CAST(trim(averageRating, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS FLOAT)
    END AS averageRating,
    CASE WHEN regexp_full_match(numVotes, '[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*')
         THEN TRY_CAST(trim(numVotes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER)
    END AS numVotes
  FROM title_ratings
  WHERE coalesce(tconst NOT IN ('\N', ''), false) AND coalesce(averageRating NOT IN ('\N', ''), false)
    AND coalesce(numVotes NOT IN ('\N', ''), false)
),
catalog_text AS (
  SELECT nullif(show_id, '') AS show_id, nullif(title, '') AS title, nullif(type, '') AS type,
    nullif(release_year, '') AS release_year,
    trim(nullif(date_added, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS date_added,
    nullif(rating, '') AS rating, nullif(duration, '') AS duration, nullif(listed_in, '') AS listed_in
  FROM catalog_titles
),
catalog AS (
  SELECT show_id, title, type,
    CASE WHEN regexp_full_match(release_year, '[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*')
         THEN TRY_CAST(trim(release_year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER)
    END AS release_year,
    CASE WHEN regexp_full_match(date_added, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
         THEN CAST(try_strptime(date_added, '%B %d, %Y') AS DATE)
    END AS date_added,
    rating, duration, listed_in,
    trim(lower(replace(regexp_replace(title, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS _norm
  FROM catalog_text
  WHERE title IS NOT NULL AND release_year IS NOT NULL
),
rated AS (
  SELECT b.tconst, b.titleType, b.primaryTitle, b.startYear, b.genres, r.averageRating, r.numVotes, b._norm
  FROM basics b JOIN ratings r ON b.tconst = r.tconst
),
ranked AS (
  SELECT c.title, r.averageRating, r.numVotes,
    CASE WHEN r.averageRating IS NOT NULL AND r.numVotes >= 0
         THEN CAST(r.averageRating AS DOUBLE) + ln(CAST(r.numVotes AS BIGINT) + 1) END AS recommend_score,
    c.release_year, c.rating, c.duration, r.genres, c.listed_in,
    r.startYear AS _start_year
  FROM rated r JOIN catalog c ON r._norm = c._norm
),
ranked_categories AS (
  SELECT DISTINCT k.*, trim(u.piece, ' ') AS category
  FROM (SELECT *, row_number() OVER () AS _row FROM ranked) k,
       unnest(string_split(k.listed_in, ',')) AS u(piece)
  WHERE trim(u.piece, ' ') <> ''
)

SELECT tconst, reason, raw_rating, raw_votes FROM (
  SELECT r.tconst, r.averageRating AS raw_rating, r.numVotes AS raw_votes,
    CASE WHEN NOT (coalesce(r.tconst NOT IN ('\N', ''), false) AND coalesce(r.averageRating NOT IN ('\N', ''), false)
      AND coalesce(r.numVotes NOT IN ('\N', ''), false)) THEN 'missing_required' END AS r1,
    CASE WHEN coalesce(r.averageRating NOT IN ('\N', ''), false)
      AND NOT coalesce(regexp_full_match(r.averageRating, '[ \t\n\r\x0b\x0c]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0b\x0c]*')
        AND TRY_CAST(trim(r.averageRating, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) BETWEEN 1.0 AND 10.0, false)
      THEN 'bad_rating' END AS r2,
    CASE WHEN coalesce(r.numVotes NOT IN ('\N', ''), false)
      AND NOT coalesce(regexp_full_match(r.numVotes, '[ \t\n\r\x0b\x0c]*[0-9]+[ \t\n\r\x0b\x0c]*')
        AND TRY_CAST(trim(r.numVotes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL, false)
      THEN 'bad_votes' END AS r3,
    CASE WHEN NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst) THEN 'orphan' END AS r4
  FROM title_ratings r
) t, unnest([r1, r2, r3, r4]) AS u(reason)
WHERE reason IS NOT NULL

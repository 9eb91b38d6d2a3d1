SELECT tconst, reason, raw_start_year FROM (
  SELECT tconst, startYear AS raw_start_year,
    CASE WHEN NOT (coalesce(tconst NOT IN ('\N', ''), false) AND coalesce(titleType NOT IN ('\N', ''), false)
      AND coalesce(primaryTitle NOT IN ('\N', ''), false) AND coalesce(startYear NOT IN ('\N', ''), false)
      AND coalesce(genres NOT IN ('\N', ''), false)) THEN 'missing_required' END AS r1,
    CASE WHEN coalesce(startYear NOT IN ('\N', ''), false)
      AND NOT coalesce(regexp_full_match(startYear, '[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*')
        AND TRY_CAST(trim(startYear, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL, false)
      THEN 'bad_start_year' END AS r2
  FROM title_basics
) t, unnest([r1, r2]) AS u(reason)
WHERE reason IS NOT NULL

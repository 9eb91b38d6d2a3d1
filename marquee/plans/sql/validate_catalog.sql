SELECT show_id, reason, raw_value FROM (
  SELECT show_id, title, release_year, date_added,
    CASE WHEN nullif(title, '') IS NULL THEN 'missing_title' END AS r1,
    CASE WHEN nullif(release_year, '') IS NULL THEN 'missing_release_year' END AS r2,
    CASE WHEN nullif(release_year, '') IS NOT NULL
      AND NOT coalesce(regexp_full_match(release_year, '[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*')
        AND TRY_CAST(trim(release_year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL, false)
      THEN 'bad_release_year' END AS r3,
    CASE WHEN nullif(date_added, '') IS NOT NULL AND NOT coalesce(
        regexp_full_match(trim(date_added, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
          '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
        AND try_strptime(trim(date_added, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%B %d, %Y') IS NOT NULL, false)
      THEN 'bad_date_added' END AS r4
  FROM catalog_titles
) t, unnest([r1, r2, r3, r4]) AS u(reason),
LATERAL (SELECT CASE reason WHEN 'missing_title' THEN t.title WHEN 'bad_date_added' THEN t.date_added
                ELSE t.release_year END AS raw_value) v
WHERE reason IS NOT NULL

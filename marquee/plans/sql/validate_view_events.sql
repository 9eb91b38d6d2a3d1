-- uses: events
SELECT event_id, reason FROM (
  SELECT v.event_id,
    CASE WHEN v.user_id IS NULL THEN 'missing_user' END AS r1,
    CASE WHEN v.show_id IS NULL THEN 'missing_show' END AS r2,
    CASE WHEN v.show_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_titles c WHERE c.show_id = v.show_id)
         THEN 'unknown_show' END AS r3,
    CASE WHEN v.rating IS NOT NULL AND NOT coalesce(v.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
         AND NOT isnan(v.rating), false) THEN 'bad_rating' END AS r4
  FROM view_ratings v
) t, unnest([r1, r2, r3, r4]) AS u(reason)
WHERE reason IS NOT NULL
UNION ALL
SELECT event_id, 'duplicate' AS reason FROM (
  SELECT event_id, row_number() OVER (PARTITION BY event_id) AS _copy FROM view_ratings
) WHERE _copy > 1

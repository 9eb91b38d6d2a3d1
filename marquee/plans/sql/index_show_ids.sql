-- uses: events
SELECT show_id, CAST(row_number() OVER (ORDER BY row_count DESC, show_id ASC) - 1 AS INTEGER) AS item_id, row_count
FROM (SELECT show_id, count(*) AS row_count FROM view_ratings WHERE show_id IS NOT NULL GROUP BY show_id)

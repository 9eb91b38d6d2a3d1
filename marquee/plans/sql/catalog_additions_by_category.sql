SELECT CAST(date_trunc('month', c.date_added) AS DATE) AS month, trim(u.piece, ' ') AS category,
  count(DISTINCT c.show_id) AS shows
FROM catalog c, unnest(string_split(c.listed_in, ',')) AS u(piece)
WHERE c.date_added IS NOT NULL AND trim(u.piece, ' ') <> ''
GROUP BY 1, 2

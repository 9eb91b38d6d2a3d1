SELECT trim(u.piece, ' ') AS category, c.type, count(DISTINCT c.show_id) AS shows
FROM catalog c, unnest(string_split(c.listed_in, ',')) AS u(piece)
WHERE trim(u.piece, ' ') <> ''
GROUP BY 1, 2

SELECT u.piece AS genre, b.titleType, count(DISTINCT b.tconst) AS titles
FROM basics b, unnest(string_split(b.genres, ',')) AS u(piece)
WHERE u.piece <> ''
GROUP BY 1, 2

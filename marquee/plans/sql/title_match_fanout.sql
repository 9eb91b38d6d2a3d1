SELECT l.k AS normalized_title, l.n AS reference_rows, r.n AS catalog_rows, l.n * r.n AS joined_rows
FROM (SELECT _norm AS k, count(*) AS n FROM rated GROUP BY 1) l
JOIN (SELECT _norm AS k, count(*) AS n FROM catalog GROUP BY 1) r ON l.k = r.k

SELECT CAST(date_trunc('month', date_added) AS DATE) AS month, type, count(DISTINCT show_id) AS shows
FROM catalog WHERE date_added IS NOT NULL GROUP BY 1, 2

SELECT DISTINCT show_id, title, _norm AS normalized_title
FROM catalog c
WHERE NOT EXISTS (SELECT 1 FROM basics b WHERE b._norm = c._norm)

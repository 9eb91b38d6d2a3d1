SELECT category, count(*) AS ranked_rows, avg(recommend_score) AS mean_score, max(recommend_score) AS best_score
FROM ranked_categories GROUP BY category

-- uses: events
SELECT a.show_id AS show_a, b.show_id AS show_b, count(*) AS common_fans
FROM interactions a JOIN interactions b ON a.user_id = b.user_id AND a.show_id < b.show_id
WHERE a.rating >= 4.0 AND b.rating >= 4.0
GROUP BY 1, 2 HAVING count(*) >= 10

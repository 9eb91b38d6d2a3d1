-- uses: events
SELECT i.user_id, sc.category, count(*) AS rated_shows, avg(i.rating) AS mean_rating
FROM interactions i JOIN (
  SELECT DISTINCT c.show_id, trim(u.piece, ' ') AS category
  FROM catalog_titles c, unnest(string_split(c.listed_in, ',')) AS u(piece)
  WHERE nullif(c.title, '') IS NOT NULL AND nullif(c.release_year, '') IS NOT NULL
    AND nullif(c.listed_in, '') IS NOT NULL AND trim(u.piece, ' ') <> '' AND c.show_id IS NOT NULL
) sc ON i.show_id = sc.show_id
GROUP BY i.user_id, sc.category

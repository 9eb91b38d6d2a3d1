SELECT show_id, title, type, release_year, date_added, rating, duration, listed_in FROM catalog

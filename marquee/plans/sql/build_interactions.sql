-- uses: events
SELECT user_id, show_id, rating, rated_at, rating_events FROM interactions

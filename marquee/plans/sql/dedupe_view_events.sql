-- uses: events
SELECT event_id, user_id, show_id, rating, event_time, received_at, device FROM ev

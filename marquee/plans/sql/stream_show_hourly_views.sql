-- uses: events
-- Every event counted: the lateness limit may drop events, never add them.
SELECT show_id, time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS window_start, count(*) AS views
FROM ev WHERE show_id IS NOT NULL GROUP BY 1, 2

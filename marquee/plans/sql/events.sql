-- The event log de-duplicated on event_id (a prefix shared by the event queries). Valid
-- ratings are half stars from 0.5 to 5.0.
WITH
ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id) AS _copy FROM view_ratings
  ) WHERE _copy = 1
),
valid AS (
  SELECT *, coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND NOT isnan(rating), false) AS _valid
  FROM ev
),
interactions AS (
  SELECT user_id, show_id, arg_max(rating, (event_time, event_id)) AS rating, max(event_time) AS rated_at,
    count(*) AS rating_events
  FROM valid WHERE _valid AND user_id IS NOT NULL AND show_id IS NOT NULL
  GROUP BY user_id, show_id
)

WITH ordered AS (
  SELECT user_id, ts, event_id, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR ts - before > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM ordered)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events FROM numbered GROUP BY user_id, visit

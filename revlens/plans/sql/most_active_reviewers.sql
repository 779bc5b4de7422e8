WITH counts AS (SELECT user_id, count(*) AS reviews FROM review WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY reviews DESC, user_id LIMIT 10),
names AS (SELECT DISTINCT user_id, name FROM reviewers)
SELECT c.user_id, c.reviews, n.name FROM counts c LEFT JOIN names n USING (user_id)

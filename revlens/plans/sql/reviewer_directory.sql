WITH users AS (SELECT DISTINCT user_id, name, url FROM reviewers),
counts AS (SELECT user_id, count(*) AS n FROM review WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.name, u.url, coalesce(c.n, 0) AS reviews FROM users u LEFT JOIN counts c USING (user_id)

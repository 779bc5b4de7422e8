SELECT user_id, count(*) AS reviews FROM review
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewers) GROUP BY user_id

SELECT review_id, count(*) AS versions, sum(n) AS row_count FROM (
  SELECT review_id, user_id, business_id, stars, count(*) AS n FROM review GROUP BY ALL) t
GROUP BY review_id HAVING count(*) >= 2

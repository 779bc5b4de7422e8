SELECT review_id, user_id, business_id, stars, count(*) AS copies FROM review
GROUP BY review_id, user_id, business_id, stars HAVING count(*) >= 2

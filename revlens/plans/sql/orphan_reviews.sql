SELECT review_id, user_id, business_id, stars FROM review
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business)

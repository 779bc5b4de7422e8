WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT user_id, reviews_a, reviews_b FROM (
  SELECT r.user_id,
         sum(CASE WHEN contains(l.full_address, 'Palo Alto') THEN 1 ELSE 0 END) AS reviews_a,
         sum(CASE WHEN contains(l.full_address, 'Stanford') THEN 1 ELSE 0 END) AS reviews_b
  FROM review r JOIN latest l USING (business_id) WHERE r.user_id IS NOT NULL GROUP BY r.user_id) t
WHERE reviews_a > 0 AND reviews_b > 0

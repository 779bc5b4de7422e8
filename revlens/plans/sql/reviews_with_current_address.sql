WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT r.review_id, r.user_id, r.business_id, r.stars, l.full_address, l.categories
FROM review r JOIN latest l USING (business_id)

WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
ratings AS (
  SELECT r.user_id, r.stars AS rating FROM review r JOIN latest l USING (business_id)
  WHERE contains(l.full_address, 'Stanford') AND r.stars IS NOT NULL)
SELECT coalesce(user_id, '') || chr(9) || rating AS line FROM ratings

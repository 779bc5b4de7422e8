WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
cats AS (SELECT DISTINCT business_id, unnest(CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END) AS category FROM latest)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS businesses
FROM cats a JOIN cats b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY a.category, b.category

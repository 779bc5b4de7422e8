WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT category, count(*) AS businesses FROM (
  SELECT DISTINCT business_id, unnest(CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END) AS category FROM latest WHERE contains(full_address, 'Palo Alto')) t
GROUP BY category

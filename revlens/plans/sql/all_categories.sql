SELECT category, count(DISTINCT CASE WHEN business_id <> '' THEN business_id END) AS businesses
FROM (SELECT business_id, unnest(CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END) AS category FROM business) t GROUP BY category

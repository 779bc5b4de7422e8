SELECT line_no, business_id, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, unnest(tokens) AS category
FROM (SELECT line_no, business_id, CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END AS tokens FROM business) t
WHERE len(tokens) > 0

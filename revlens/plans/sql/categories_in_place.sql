WITH cats AS (
  SELECT DISTINCT unnest(CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END) AS category FROM business WHERE contains(full_address, 'Palo Alto'))
SELECT category FROM cats

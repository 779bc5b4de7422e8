WITH latest AS (
  SELECT business_id, full_address, categories FROM business WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
plain AS (
  SELECT business_id, regexp_replace(lower(full_address), '[^\p{L}\p{Nd}]', '', 'g') AS address, regexp_extract_all(full_address, '[0-9]+') AS digits,
         CASE WHEN length(categories) >= 6 THEN list_distinct(list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda x: x <> '')) END AS names
  FROM latest WHERE full_address IS NOT NULL)
SELECT a.business_id AS business_a, b.business_id AS business_b, CAST(levenshtein(a.address, b.address) AS INTEGER) AS edits,
       CAST(len(list_intersect(a.names, b.names)) AS BIGINT) AS shared_categories
FROM plain a JOIN plain b ON a.digits = b.digits AND a.business_id < b.business_id
WHERE a.address <> '' AND b.address <> '' AND levenshtein(a.address, b.address) <= 2 AND len(list_intersect(a.names, b.names)) > 0

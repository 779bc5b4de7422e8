WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT business_id, direction, current_address FROM (
  SELECT l.business_id, l.full_address AS current_address,
    CASE WHEN coalesce(contains(l.full_address, 'Stanford'), false)
              AND EXISTS (SELECT 1 FROM business e WHERE e.business_id = l.business_id AND e.line_no < l.line_no
                          AND e.full_address IS NOT NULL AND NOT contains(e.full_address, 'Stanford')) THEN 'in'
         WHEN NOT coalesce(contains(l.full_address, 'Stanford'), false)
              AND EXISTS (SELECT 1 FROM business e WHERE e.business_id = l.business_id AND e.line_no < l.line_no
                          AND contains(e.full_address, 'Stanford')) THEN 'out' END AS direction
  FROM latest l) t
WHERE direction IS NOT NULL

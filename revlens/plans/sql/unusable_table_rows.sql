SELECT source, reason, count(*) AS row_count FROM (
  SELECT 'business' AS source,
         CASE WHEN business_id = '' THEN 'blank' WHEN full_address IS NULL THEN 'no_address'
              WHEN categories IS NULL OR length(categories) < 6 THEN 'no_categories' END AS reason FROM business
  UNION ALL
  SELECT 'review',
         CASE WHEN business_id IS NULL THEN 'no_business' WHEN stars IS NULL THEN 'no_stars'
              WHEN (CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END) IS NULL THEN 'bad_rating' END FROM review) t
WHERE reason IS NOT NULL GROUP BY source, reason

SELECT business_id, count(*) AS versions, count(DISTINCT full_address) AS addresses, count(DISTINCT full_address) >= 2 AS moved
FROM (SELECT DISTINCT business_id, full_address, categories, extra FROM business WHERE business_id <> '') t
GROUP BY business_id HAVING count(*) >= 2

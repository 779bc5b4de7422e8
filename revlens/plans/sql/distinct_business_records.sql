SELECT business_id, full_address, categories, extra, count(*) AS records FROM business
GROUP BY business_id, full_address, categories, extra

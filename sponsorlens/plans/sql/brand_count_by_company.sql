SELECT company_id, count(*) AS brand_count
FROM brands
WHERE company_id IS NOT NULL
GROUP BY ALL

SELECT *, count(*) AS row_count
FROM (
    SELECT 'creators' AS table_name, creator_name AS name, NULL AS parent_id FROM creators
    UNION ALL SELECT 'parent_companies', company_name, NULL FROM parent_companies
    UNION ALL SELECT 'brands', brand_name, company_id FROM brands
    UNION ALL SELECT 'campaigns', campaign_name, brand_id FROM campaigns
)
GROUP BY ALL
HAVING row_count > 1

-- uses: title_cases
SELECT table_name, column_name, row_id, label AS old_value, titled AS new_value
FROM (
    SELECT 'creators', 'niche', creator_id, niche FROM creators
    UNION ALL SELECT 'brands', 'industry', brand_id, industry FROM brands
    UNION ALL SELECT 'platforms', 'platform_name', platform_id, platform_name FROM platforms
    UNION ALL SELECT 'campaigns', 'campaign_goal', campaign_id, campaign_goal FROM campaigns
    UNION ALL SELECT 'campaigns', 'campaign_type', campaign_id, campaign_type FROM campaigns
) AS cells (table_name, column_name, row_id, label)
JOIN title_cases USING (label)
WHERE label <> titled

-- uses: table_cells
WITH audited AS (
    SELECT table_name, unnest(names) AS column_name, is_expected
    FROM (VALUES
        ('creators', false, ['follower_count', 'post_count']),
        ('brands', false, ['brand_name', 'company_id', 'industry']),
        ('parent_companies', false, ['company_name']),
        ('campaigns', false,
         ['campaign_name', 'campaign_type', 'campaign_goal', 'start_date', 'end_date', 'budget']),
        ('collaborations', false, ['campaign_id', 'creator_id', 'content_type']),
        ('performance_metrics', false,
         ['impressions', 'unique_reach', 'clicks', 'likes', 'shares', 'comments', 'is_verified']),
        ('creators', true, ['creator_name', 'niche']),
        ('campaigns', true, ['product_id']),
        ('performance_metrics', true,
         ['leads', 'conversions', 'revenue_generated', 'lead_quality_score'])
    ) AS lists (table_name, is_expected, names)
)
SELECT audited.*, count(gaps.column_name) AS null_count
FROM audited
LEFT JOIN (FROM table_cells WHERE cell IS NULL) AS gaps USING (table_name, column_name)
GROUP BY ALL

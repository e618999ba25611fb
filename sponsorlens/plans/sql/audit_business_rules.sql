-- uses: titled_campaigns
SELECT 'duration' AS rule, count(*) AS violations
FROM titled_campaigns
WHERE if(campaign_type = 'Brand Ambassador',
         end_date - start_date NOT BETWEEN 90 AND 1095,
         end_date - start_date NOT BETWEEN 14 AND 90)
UNION ALL
SELECT 'payment_share', count(*)
FROM (SELECT campaign_id, sum(payment_amount) AS paid FROM collaborations GROUP BY ALL)
JOIN campaigns USING (campaign_id)
WHERE budget > 0 AND paid NOT BETWEEN 0.60 * budget AND 0.85 * budget
UNION ALL
SELECT 'foreign_product', count(*)
FROM campaigns JOIN products USING (product_id)
WHERE campaigns.brand_id <> products.brand_id
UNION ALL
SELECT 'company_without_campaign', count(*)
FROM parent_companies ANTI JOIN (FROM brands JOIN campaigns USING (brand_id)) USING (company_id)
UNION ALL
SELECT 'campaign_without_creator', count(*)
FROM campaigns ANTI JOIN collaborations USING (campaign_id)
UNION ALL
SELECT 'collaboration_without_platform', count(*)
FROM collaborations ANTI JOIN collaboration_platforms USING (collaboration_id)
UNION ALL
SELECT 'unlinked_metric', count(*)
FROM performance_metrics ANTI JOIN collaboration_platforms USING (collaboration_id, platform_id)
WHERE collaboration_id IS NOT NULL AND platform_id IS NOT NULL
UNION ALL
SELECT 'metric_outside_goal', count(*)
FROM performance_metrics
JOIN collaborations USING (collaboration_id)
JOIN titled_campaigns USING (campaign_id)
WHERE (campaign_goal <> 'Lead Generation' AND coalesce(leads, lead_quality_score) IS NOT NULL)
   OR (campaign_goal <> 'Conversion' AND coalesce(conversions, revenue_generated) IS NOT NULL)

-- uses: impute_payments
SELECT table_name, found[1] AS column_name, found[2] AS rule, found[3] AS violations
FROM (
    SELECT 'creators', unnest([
        ('follower_count', 'negative', count(*) FILTER (follower_count < 0)),
        ('post_count', 'negative', count(*) FILTER (post_count < 0))
    ]) FROM creators
    UNION ALL
    SELECT 'campaigns', unnest([
        ('budget', 'not_positive', count(*) FILTER (budget <= 0))
    ]) FROM campaigns
    UNION ALL
    SELECT 'collaborations', unnest([
        ('payment_amount', 'not_positive', count(*) FILTER (payment_amount <= 0))
    ]) FROM impute_payments
    UNION ALL
    SELECT 'performance_metrics', unnest([
        ('impressions', 'not_positive', count(*) FILTER (impressions <= 0)),
        ('unique_reach', 'negative', count(*) FILTER (unique_reach < 0)),
        ('clicks', 'negative', count(*) FILTER (clicks < 0)),
        ('likes', 'negative', count(*) FILTER (likes < 0)),
        ('shares', 'negative', count(*) FILTER (shares < 0)),
        ('comments', 'negative', count(*) FILTER (comments < 0)),
        ('leads', 'negative', count(*) FILTER (leads < 0)),
        ('conversions', 'negative', count(*) FILTER (conversions < 0)),
        ('revenue_generated', 'negative', count(*) FILTER (revenue_generated < 0)),
        ('lead_quality_score', 'outside_0_100',
         count(*) FILTER (lead_quality_score NOT BETWEEN 0 AND 100)),
        ('clicks', 'above_impressions', count(*) FILTER (clicks > impressions)),
        ('unique_reach', 'above_impressions', count(*) FILTER (unique_reach > impressions)),
        ('likes', 'above_impressions', count(*) FILTER (likes > impressions))
    ]) FROM performance_metrics
) AS counts (table_name, found)

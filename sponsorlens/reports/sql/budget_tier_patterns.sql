-- uses: kpi_summary, impute_payments
SELECT industry,
       MAP {
           'small': '1. Small (<$10K)',
           'medium': '2. Medium ($10K-$50K)',
           'large': '3. Large (>$50K)'
       }[tier] AS budget_tier,
       count(DISTINCT campaign_id) AS campaign_count,
       (sum(budget * 1000)::HUGEINT // count(budget) * 0.001)::DECIMAL(18, 2) AS avg_budget,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions
FROM kpi_summary
JOIN (SELECT collaboration_id, budget_tier AS tier FROM impute_payments) USING (collaboration_id)
GROUP BY ALL

-- uses: kpi_summary
SELECT company_name, brand_name, industry,
       count(DISTINCT campaign_id) AS campaign_count,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions,
       sum(budget)::DECIMAL(22, 2) AS total_budget_spent
FROM kpi_summary
GROUP BY ALL

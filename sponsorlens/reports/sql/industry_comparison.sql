-- uses: kpi_summary
SELECT industry,
       count(DISTINCT brand_id) AS brand_count,
       count(DISTINCT campaign_id) AS campaign_count,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions,
       (sum(budget * 1000)::HUGEINT // count(budget) * 0.001)::DECIMAL(18, 2) AS avg_campaign_budget
FROM kpi_summary
GROUP BY ALL

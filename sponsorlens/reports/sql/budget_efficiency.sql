-- uses: kpi_summary
SELECT campaign_name, campaign_goal, brand_name, budget,
       sum(impressions)::BIGINT AS total_impressions,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(impressions) * 100000 // nullif(budget * 100, 0)::HUGEINT * 0.001)::DECIMAL(18, 2)
           AS impressions_per_dollar,
       (
           sum(engagement_rate * 100)::HUGEINT * 100000000
               // nullif(count(engagement_rate) * budget * 100, 0)::HUGEINT * 0.00001
       )::DECIMAL(22, 4) AS engagement_per_1000_dollars
FROM kpi_summary
GROUP BY campaign_name, campaign_goal, brand_name, budget
ORDER BY impressions_per_dollar DESC NULLS FIRST, campaign_name, campaign_goal, brand_name, budget
LIMIT 20

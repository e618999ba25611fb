-- uses: kpi_summary
SELECT industry, campaign_goal, niche,
       count(DISTINCT creator_id) AS creator_count,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions
FROM kpi_summary
GROUP BY ALL
HAVING creator_count >= 3

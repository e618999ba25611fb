-- uses: kpi_summary
SELECT grouping(campaign_goal) = 1 AS all_goals,
       grouping(platform_name) = 1 AS all_platforms,
       grouping(niche) = 1 AS all_niches,
       campaign_goal, platform_name, niche,
       count(*) AS metric_rows,
       count(DISTINCT campaign_id) AS campaign_count,
       count(DISTINCT creator_id) AS creator_count,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions
FROM kpi_summary
GROUP BY CUBE (campaign_goal, platform_name, niche)
HAVING metric_rows > 0

-- uses: kpi_summary
SELECT grouping(campaign_goal) = 1 AS is_total,
       campaign_goal,
       count(DISTINCT campaign_id) AS campaign_count,
       count(DISTINCT creator_id) AS creator_count,
       sum(impressions)::BIGINT AS total_impressions,
       sum(unique_reach)::BIGINT AS total_unique_reach,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr
FROM kpi_summary
GROUP BY ROLLUP (campaign_goal)

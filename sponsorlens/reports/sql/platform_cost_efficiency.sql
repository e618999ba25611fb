-- uses: kpi_summary
SELECT platform_name, campaign_goal,
       count(DISTINCT collaboration_id) AS collaborations,
       (sum(cpm * 1000)::HUGEINT // count(cpm) * 0.001)::DECIMAL(18, 2) AS avg_cpm,
       min(cpm) AS min_cpm,
       max(cpm) AS max_cpm,
       sum(impressions)::BIGINT AS total_impressions
FROM kpi_summary
WHERE cpm IS NOT NULL
GROUP BY ALL

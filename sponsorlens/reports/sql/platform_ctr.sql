-- uses: kpi_summary
SELECT platform_name,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       min(ctr) AS min_ctr,
       max(ctr) AS max_ctr,
       count(DISTINCT collaboration_id) AS total_collaborations,
       sum(clicks)::BIGINT AS total_clicks,
       sum(impressions)::BIGINT AS total_impressions
FROM kpi_summary
GROUP BY ALL

-- uses: kpi_summary
SELECT metric_date, platform_name, campaign_goal,
       count(*) AS metric_rows,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate
FROM kpi_summary
GROUP BY ALL

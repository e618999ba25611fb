-- uses: kpi_summary
WITH yearly AS (
    SELECT platform_name,
           year(metric_date)::INTEGER AS year,
           sum(impressions)::BIGINT AS total_impressions,
           (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
               AS avg_engagement_rate
    FROM kpi_summary
    GROUP BY ALL
)
SELECT now.*,
       (
           (now.total_impressions - past.total_impressions)::HUGEINT * 100000
               // if(past.total_impressions > 0, past.total_impressions, NULL) * 0.001
       )::DECIMAL(22, 2) AS impressions_growth_pct,
       (now.avg_engagement_rate - past.avg_engagement_rate)::DECIMAL(18, 2) AS engagement_change
FROM yearly AS now
LEFT JOIN yearly AS past ON past.platform_name = now.platform_name AND past.year = now.year - 1

-- uses: kpi_arrivals
SELECT campaign_goal,
       date_trunc('month', metric_date)::DATE AS metric_month,
       count(*) FILTER (received_at < TIMESTAMP '2025-07-01') AS rows_before,
       count(*) FILTER (received_at >= TIMESTAMP '2025-07-01') AS rows_added,
       count(*) AS rows_after,
       sum(impressions)::BIGINT AS total_impressions,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate
FROM kpi_arrivals
GROUP BY ALL

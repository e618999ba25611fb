-- uses: kpi_summary
-- Progress is compared in whole numbers: elapsed / length <= 0.33 is 100 * elapsed <= 33 * length.
SELECT campaign_goal,
       CASE
           WHEN 100 * elapsed <= 33 * length THEN '1. Early (first third)'
           WHEN 100 * elapsed <= 66 * length THEN '2. Mid (second third)'
           ELSE '3. Late (final third)'
       END AS campaign_phase,
       count(*) AS metric_rows,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       (sum(impressions) * 1000 // count(impressions) * 0.001)::DECIMAL(18, 2) AS avg_impressions
FROM (
    SELECT *,
           (metric_date - start_date) * sign(campaign_duration_days) AS elapsed,
           nullif(abs(campaign_duration_days), 0) AS length
    FROM kpi_summary
)
GROUP BY ALL

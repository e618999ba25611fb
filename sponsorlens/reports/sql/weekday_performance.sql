-- uses: kpi_summary
SELECT rpad(dayname(metric_date), 9, ' ') AS day_of_week,
       dayofweek(metric_date)::INTEGER AS day_number,
       count(*) AS metric_rows,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       (sum(impressions) * 1000 // count(impressions) * 0.001)::DECIMAL(18, 2) AS avg_impressions
FROM kpi_summary
GROUP BY ALL

-- uses: kpi_summary
SELECT creator_name, niche,
       count(DISTINCT platform_name) AS platforms_active_on,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       (max(engagement_rate) - min(engagement_rate))::DECIMAL(18, 2) AS engagement_variance,
       array_to_string(list_sort(list(DISTINCT platform_name)), ', ') AS platforms
FROM kpi_summary
GROUP BY ALL
HAVING platforms_active_on >= 2

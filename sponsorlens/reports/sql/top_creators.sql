-- uses: kpi_summary
SELECT creator_name, niche, platform_name,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr
FROM kpi_summary
GROUP BY ALL
ORDER BY avg_engagement_rate DESC NULLS FIRST, creator_name, niche, platform_name
LIMIT 10

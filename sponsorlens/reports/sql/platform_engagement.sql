-- uses: kpi_summary
SELECT platform_name,
       count(DISTINCT collaboration_id) AS total_collaborations,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions,
       sum(unique_reach)::BIGINT AS total_unique_reach,
       (sum(impressions_per_day * 1000)::HUGEINT // count(impressions_per_day) * 0.001)::DECIMAL(18, 2)
           AS avg_impressions_per_day
FROM kpi_summary
GROUP BY ALL

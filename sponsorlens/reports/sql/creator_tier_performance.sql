-- uses: kpi_summary
SELECT CASE
           WHEN follower_count >= 1000000 THEN 'Mega'
           WHEN follower_count >= 100000 THEN 'Macro'
           WHEN follower_count >= 10000 THEN 'Micro'
           WHEN follower_count IS NOT NULL THEN 'Nano'
           ELSE 'Unknown'
       END AS creator_tier,
       count(DISTINCT creator_id) AS creator_count,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions
FROM kpi_summary
GROUP BY ALL

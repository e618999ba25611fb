-- uses: kpi_summary
SELECT campaign_goal, campaign_type,
       count(DISTINCT campaign_id) AS campaign_count,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       sum(impressions)::BIGINT AS total_impressions,
       (sum(budget_utilisation_pct * 1000)::HUGEINT // count(budget_utilisation_pct) * 0.001)::DECIMAL(18, 2)
           AS avg_budget_utilisation
FROM kpi_summary
GROUP BY ALL

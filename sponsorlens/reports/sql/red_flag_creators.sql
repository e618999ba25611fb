-- uses: kpi_summary
SELECT creator_name, campaign_name,
       (sum(budget_utilisation_pct * 1000)::HUGEINT // count(budget_utilisation_pct) * 0.001)::DECIMAL(18, 2)
           AS avg_budget_utilisation,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate
FROM kpi_summary
WHERE budget_utilisation_pct > 40 AND engagement_rate < 9.75
GROUP BY ALL

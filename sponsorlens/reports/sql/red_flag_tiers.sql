-- uses: kpi_summary
SELECT collaboration_id, creator_id, campaign_id, platform_name, metric_date,
       budget_utilisation_pct, engagement_rate,
       CASE
           WHEN budget_utilisation_pct > 40 AND engagement_rate < 9.75 THEN 'High Risk'
           WHEN budget_utilisation_pct > 28 AND engagement_rate < 9.75 THEN 'Medium Risk'
           WHEN budget_utilisation_pct > 28 AND engagement_rate < 14.59 THEN 'Low Risk'
           ELSE 'No Flag'
       END AS risk_tier
FROM kpi_summary

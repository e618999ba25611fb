-- uses: red_flag_tiers
SELECT collaboration_id, creator_id, campaign_id, budget_utilisation_pct,
       count(*) AS flagged_rows,
       min(metric_date) AS first_flag_date,
       max(metric_date) AS last_flag_date,
       min(engagement_rate) AS min_engagement_rate
FROM red_flag_tiers
WHERE risk_tier = 'High Risk'
GROUP BY ALL

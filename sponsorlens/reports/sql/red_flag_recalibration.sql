-- uses: red_flag_tiers, red_flag_thresholds
SELECT risk_tier AS fixed_tier,
       CASE
           WHEN very_costly AND very_weak THEN 'High Risk'
           WHEN costly AND very_weak THEN 'Medium Risk'
           WHEN costly AND weak THEN 'Low Risk'
           ELSE 'No Flag'
       END AS recalibrated_tier,
       count(*) AS row_count,
       count(DISTINCT collaboration_id) AS collaborations
FROM (
    SELECT *,
           budget_utilisation_pct > (SELECT utilisation_p90 FROM red_flag_thresholds)
               AS very_costly,
           budget_utilisation_pct > (SELECT utilisation_p75 FROM red_flag_thresholds) AS costly,
           engagement_rate < (SELECT engagement_p25 FROM red_flag_thresholds) AS very_weak,
           engagement_rate < (SELECT engagement_mean FROM red_flag_thresholds) AS weak
    FROM red_flag_tiers
)
GROUP BY ALL

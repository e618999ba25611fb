-- uses: kpi_summary, red_flag_tiers
SELECT industry, campaign_goal, (row_number() OVER best_first)::INTEGER AS place,
       * EXCLUDE (industry, campaign_goal)
FROM (
    SELECT industry, campaign_goal, creator_id, creator_name, niche,
           count(DISTINCT collaboration_id) AS collaborations,
           (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
               AS avg_engagement_rate
    FROM kpi_summary
    WHERE industry IS NOT NULL AND campaign_goal IS NOT NULL AND engagement_rate IS NOT NULL
      AND creator_id NOT IN (SELECT creator_id FROM red_flag_tiers WHERE risk_tier = 'High Risk')
    GROUP BY ALL
)
WINDOW best_first AS (
    PARTITION BY industry, campaign_goal ORDER BY avg_engagement_rate DESC, creator_id
)
QUALIFY place <= 10

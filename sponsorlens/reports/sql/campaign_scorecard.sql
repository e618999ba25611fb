-- uses: kpi_summary
WITH paid AS (
    SELECT campaign_id, count(*) AS collaborations, sum(payment_amount)::DECIMAL(22, 2) AS spend
    FROM (SELECT DISTINCT campaign_id, collaboration_id, payment_amount FROM kpi_summary)
    GROUP BY ALL
),
earned AS (
    SELECT campaign_id, campaign_goal, budget,
           sum(impressions)::BIGINT AS total_impressions,
           sum(leads)::BIGINT AS total_leads,
           sum(revenue_generated)::DECIMAL(22, 2) AS total_revenue,
           coalesce(sum(likes), 0) + coalesce(sum(comments), 0) + coalesce(sum(shares), 0)
               AS reactions
    FROM kpi_summary
    GROUP BY ALL
)
SELECT campaign_id, campaign_goal, budget, collaborations, spend,
       total_impressions, total_leads, total_revenue,
       MAP {
           'Awareness': 'cpm', 'Reach': 'cpm', 'Engagement': 'engagement_rate',
           'Lead Generation': 'cpl', 'Conversion': 'roas'
       }[campaign_goal] AS goal_kpi,
       (0.001 * CASE
           WHEN goal_kpi = 'cpm' AND total_impressions > 0
               THEN (spend * 1000000)::HUGEINT // total_impressions
           WHEN goal_kpi = 'engagement_rate' AND total_impressions > 0
               THEN reactions * 100000 // total_impressions
           WHEN goal_kpi = 'cpl' AND total_leads > 0 THEN (spend * 1000)::HUGEINT // total_leads
           WHEN goal_kpi = 'roas' AND spend > 0
               THEN (total_revenue * 100000)::HUGEINT // (spend * 100)::HUGEINT
       END)::DECIMAL(22, 2) AS goal_kpi_value
FROM earned
JOIN paid USING (campaign_id)

-- uses: kpi_summary
SELECT * EXCLUDE (rate_sum, days),
       (
           (budget_utilisation_pct * 100)::HUGEINT * days * 1000
               // nullif(rate_sum * 100, 0)::HUGEINT * 0.001
       )::DECIMAL(18, 2) AS red_flag_score
FROM (
    SELECT creator_name, niche, brand_name, campaign_name,
           max(budget_utilisation_pct) AS budget_utilisation_pct,
           (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
               AS avg_engagement_rate,
           (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
           sum(impressions)::BIGINT AS total_impressions,
           payment_amount,
           sum(engagement_rate) AS rate_sum,
           count(engagement_rate) AS days
    FROM kpi_summary
    GROUP BY ALL
)
WHERE budget_utilisation_pct > 20 AND rate_sum < 10 * days
ORDER BY red_flag_score DESC NULLS FIRST,
         creator_name, niche, brand_name, campaign_name, payment_amount
LIMIT 20

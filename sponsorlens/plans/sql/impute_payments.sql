WITH tiered AS (
    SELECT collaborations.*,
           CASE
               WHEN campaigns.campaign_id IS NULL THEN NULL
               WHEN budget IS NULL OR budget > 50000 THEN 'large'
               WHEN budget >= 10000 THEN 'medium'
               ELSE 'small'
           END AS budget_tier
    FROM collaborations
    LEFT JOIN campaigns ON campaigns.campaign_id = collaborations.campaign_id
),
means AS (
    SELECT budget_tier,
           (sum(payment_amount * 1000)::HUGEINT // count(payment_amount) * 0.001)::DECIMAL(18, 2)
               AS tier_mean
    FROM tiered
    GROUP BY ALL
)
SELECT tiered.* REPLACE (coalesce(payment_amount, tier_mean)::DECIMAL(10, 2) AS payment_amount),
       tiered.payment_amount IS NULL AND tier_mean IS NOT NULL AS was_imputed
FROM tiered
LEFT JOIN means USING (budget_tier)

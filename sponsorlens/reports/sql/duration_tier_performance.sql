-- uses: kpi_summary
WITH tiers (duration_tier, longest) AS (VALUES
    ('1. Short (≤30 days)', 30),
    ('2. Medium (31-90 days)', 90),
    ('3. Long (91-180 days)', 180),
    ('4. Extended (181-365 days)', 365),
    ('5. Multi-Year (365+ days)', 2147483647)
)
SELECT duration_tier,
       count(DISTINCT campaign_id) AS campaign_count,
       (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_engagement_rate,
       (sum(ctr * 1000)::HUGEINT // count(ctr) * 0.001)::DECIMAL(18, 2) AS avg_ctr,
       (sum(impressions_per_day * 1000)::HUGEINT // count(impressions_per_day) * 0.001)::DECIMAL(18, 2)
           AS avg_impressions_per_day,
       sum(impressions)::BIGINT AS total_impressions
FROM kpi_summary
ASOF JOIN tiers ON coalesce(campaign_duration_days, 2147483647) <= longest
GROUP BY ALL

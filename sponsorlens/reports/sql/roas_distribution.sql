-- uses: kpi_summary
WITH tiers (roas_tier, lowest) AS (VALUES
    ('1. Loss (<1x)', -9999999999999999),
    ('2. Break Even (1x-2x)', 1),
    ('3. Good (2x-5x)', 2),
    ('4. Strong (5x-10x)', 5),
    ('5. Exceptional (10x+)', 10)
)
SELECT roas_tier,
       count(*) AS row_count,
       (sum(roas * 1000)::HUGEINT // count(roas) * 0.001)::DECIMAL(18, 2) AS avg_roas,
       min(roas) AS min_roas,
       max(roas) AS max_roas,
       count(DISTINCT creator_name) AS creators_in_tier
FROM kpi_summary
ASOF JOIN tiers ON roas >= lowest
GROUP BY ALL

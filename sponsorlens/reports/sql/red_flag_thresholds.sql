-- uses: kpi_summary
-- Scaled to ten-thousandths, every interpolated value is a whole number.
SELECT (shares[1]::HUGEINT * 0.0001)::DECIMAL(20, 4) AS utilisation_p90,
       (shares[2]::HUGEINT * 0.0001)::DECIMAL(20, 4) AS utilisation_p75,
       (rate::HUGEINT * 0.0001)::DECIMAL(20, 4) AS engagement_p25,
       avg_engagement_rate AS engagement_mean
FROM (
    SELECT quantile_cont((budget_utilisation_pct * 10000)::DOUBLE, [0.90, 0.75]) AS shares,
           quantile_cont((engagement_rate * 10000)::DOUBLE, 0.25) AS rate,
           (sum(engagement_rate * 1000)::HUGEINT // count(engagement_rate) * 0.001)::DECIMAL(18, 2)
               AS avg_engagement_rate
    FROM kpi_summary
)

SELECT count(*) FILTER (is_verified) AS verified,
       count(*) FILTER (NOT is_verified) AS unverified,
       (unverified * 100000 // greatest(verified + unverified, 1) * 0.001)::DECIMAL(18, 2)
           AS unverified_pct
FROM performance_metrics

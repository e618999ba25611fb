-- uses: valid_arrivals
SELECT received_at::DATE AS received_date,
       platform_id,
       count(*) AS arrivals,
       count(*) FILTER (arrival_id NOT IN (SELECT arrival_id FROM valid_arrivals)) AS rejected,
       count(*) FILTER (NOT is_verified) AS unverified,
       count(*) FILTER (
           is_verified IS NULL
           OR list_count([impressions, unique_reach, clicks, likes, shares, comments]) < 6
       ) AS incomplete,
       count(*) FILTER (received_at::DATE - metric_date > 7) AS late
FROM (SELECT DISTINCT * FROM performance_metrics)
GROUP BY ALL

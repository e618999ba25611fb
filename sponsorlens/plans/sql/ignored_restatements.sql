-- uses: valid_arrivals
WITH numbered AS (
    SELECT *,
           [impressions, unique_reach, clicks, likes, shares, comments, leads, conversions,
            revenue_generated, is_verified::INTEGER, lead_quality_score] AS measures,
           row_number() OVER (same_key ORDER BY received_at, arrival_id) AS place,
           count(*) OVER same_key AS arrivals
    FROM valid_arrivals
    WINDOW same_key AS (PARTITION BY collaboration_id, platform_id, metric_date)
)
SELECT collaboration_id, platform_id, metric_date, kept.arrivals,
       kept.arrival_id AS stored_arrival_id, latest.arrival_id AS latest_arrival_id,
       kept.impressions AS stored_impressions, latest.impressions AS latest_impressions,
       kept.is_verified AS stored_is_verified, latest.is_verified AS latest_is_verified
FROM (FROM numbered WHERE place = 1) AS kept
JOIN (FROM numbered WHERE place = arrivals) AS latest
    USING (collaboration_id, platform_id, metric_date)
WHERE kept.measures IS DISTINCT FROM latest.measures

WITH priced AS (
    SELECT creator_bookings.*,
           round(
               (budget * 100)::HUGEINT * (pool_fraction * 100)::HUGEINT * (weight * 100)::HUGEINT
                   // (sum(weight * 1000) OVER (PARTITION BY campaign_id))::HUGEINT * 0.001,
               2
           ) AS payment
    FROM creator_bookings
    JOIN campaigns USING (campaign_id)
    SEMI JOIN creators USING (creator_id)
    WHERE weight > 0 AND coalesce(length(content_type), 0) <= 80
),
links AS (
    SELECT booking_id, min(platform_id) AS platform_id
    FROM (SELECT booking_id, lower(unnest(platform_names)) AS name FROM priced)
    JOIN platforms ON name = lower(platform_name)
    GROUP BY booking_id, name
)
SELECT booking_id,
       (SELECT coalesce(max(collaboration_id), 0) FROM collaborations)
           + row_number() OVER (ORDER BY booking_id) AS collaboration_id,
       campaign_id, creator_id, content_type,
       try_cast(payment AS DECIMAL(10, 2)) AS payment_amount,
       coalesce(listed, '') AS platform_ids
FROM priced
LEFT JOIN (
    SELECT booking_id, string_agg(platform_id, ',' ORDER BY platform_id) AS listed
    FROM links
    GROUP BY ALL
) USING (booking_id)

-- uses: load_metrics
WITH placements AS (
    SELECT collaboration_id, is_agreed, is_reported, is_verified
    FROM (SELECT DISTINCT *, true AS is_agreed FROM collaboration_platforms)
    FULL JOIN (
        SELECT collaboration_id, platform_id, true AS is_reported, bool_or(is_verified) AS is_verified
        FROM load_metrics
        GROUP BY collaboration_id, platform_id
    ) USING (collaboration_id, platform_id)
)
SELECT collaboration_id, campaign_id, creator_id, payment_amount,
       count(is_agreed) AS agreed_platforms,
       count(is_agreed) FILTER (is_reported) AS reported_platforms,
       count(is_agreed) FILTER (is_verified) AS verified_platforms,
       count(is_reported) FILTER (is_agreed IS NULL) AS unagreed_platforms,
       CASE
           WHEN agreed_platforms = 0 THEN 'no_platform'
           WHEN reported_platforms = 0 THEN 'unreported'
           WHEN verified_platforms = 0 THEN 'unverified'
           WHEN verified_platforms < agreed_platforms THEN 'partial'
           ELSE 'delivered'
       END AS status
FROM collaborations
LEFT JOIN placements USING (collaboration_id)
GROUP BY collaboration_id, campaign_id, creator_id, payment_amount

SELECT *, count(*) AS row_count
FROM (
    SELECT 'platforms' AS table_name, platform_name, NULL AS owner_id, NULL AS platform_id
    FROM platforms
    UNION ALL SELECT 'creator_platforms', NULL, * FROM creator_platforms
    UNION ALL SELECT 'collaboration_platforms', NULL, * FROM collaboration_platforms
)
GROUP BY ALL
HAVING row_count > 1

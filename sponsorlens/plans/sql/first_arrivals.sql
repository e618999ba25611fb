-- uses: valid_arrivals
SELECT DISTINCT ON (collaboration_id, platform_id, metric_date) *
FROM valid_arrivals
ORDER BY received_at, arrival_id

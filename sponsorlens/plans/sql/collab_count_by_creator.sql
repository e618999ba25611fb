SELECT creator_id, count(*) AS collab_count
FROM collaborations
WHERE creator_id IS NOT NULL
GROUP BY ALL

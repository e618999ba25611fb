-- uses: collab_count_by_creator
SELECT creators.*, coalesce(collab_count, 0) AS collab_count
FROM creators
LEFT JOIN collab_count_by_creator USING (creator_id)
QUALIFY count(creator_name) OVER (PARTITION BY creator_name) > 1

-- uses: judged_uploads
SELECT upload_id,
       (SELECT coalesce(max(creator_id), 0) FROM creators)
           + row_number() OVER (ORDER BY upload_id) AS creator_id,
       fields['creator_name'] AS creator_name,
       fields['niche'] AS niche,
       fields['follower_count']::INTEGER AS follower_count,
       fields['post_count']::INTEGER AS post_count
FROM judged_uploads
WHERE target_table = 'creators' AND status = 'ok'

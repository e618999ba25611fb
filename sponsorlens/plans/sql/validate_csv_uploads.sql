-- uses: judged_uploads
SELECT upload_id, target_table, status FROM judged_uploads

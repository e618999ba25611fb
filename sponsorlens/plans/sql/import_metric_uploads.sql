-- uses: judged_uploads, load_metrics
WITH records AS MATERIALIZED (
    SELECT upload_id,
           fields['collaboration_id']::BIGINT AS collaboration_id,
           fields['platform_id']::BIGINT AS platform_id,
           fields['metric_date']::DATE AS metric_date,
           fields['impressions']::INTEGER AS impressions,
           fields['unique_reach']::INTEGER AS unique_reach,
           fields['clicks']::INTEGER AS clicks,
           fields['likes']::INTEGER AS likes,
           fields['shares']::INTEGER AS shares,
           fields['comments']::INTEGER AS comments,
           fields['leads']::INTEGER AS leads,
           fields['conversions']::INTEGER AS conversions,
           fields['revenue_generated']::DECIMAL(12, 2) AS revenue_generated,
           if(map_contains(fields, 'is_verified'), fields['is_verified']::BOOLEAN, true)
               AS is_verified,
           fields['lead_quality_score']::INTEGER AS lead_quality_score
    FROM judged_uploads
    WHERE target_table = 'performance_metrics' AND status = 'ok'
)
SELECT records.*,
       CASE
           WHEN collaboration_id NOT IN (SELECT collaboration_id FROM collaborations)
             OR platform_id NOT IN (SELECT platform_id FROM platforms) THEN 'unknown_parent'
           WHEN load_metrics.metric_date IS NOT NULL THEN 'already_stored'
           WHEN upload_id = min(upload_id) OVER same_key THEN 'inserted'
           ELSE 'repeat_in_batch'
       END AS outcome
FROM records
LEFT JOIN load_metrics USING (collaboration_id, platform_id, metric_date)
WINDOW same_key AS (PARTITION BY collaboration_id, platform_id, metric_date)

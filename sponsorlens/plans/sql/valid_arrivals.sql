-- The metric reports that loading doesn't reject, without exact copies.
SELECT DISTINCT *
FROM performance_metrics
WHERE collaboration_id IN (SELECT collaboration_id FROM collaborations)
  AND platform_id IN (SELECT platform_id FROM platforms)
  AND metric_date IS NOT NULL
  AND (greatest(unique_reach, clicks, likes) > impressions) IS NOT TRUE
  AND (lead_quality_score NOT BETWEEN 0 AND 100) IS NOT TRUE

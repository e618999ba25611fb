-- uses: valid_arrivals, first_arrivals
SELECT DISTINCT batch.arrival_id, collaboration_id, platform_id, metric_date,
       CASE
           WHEN batch.arrival_id NOT IN (SELECT arrival_id FROM valid_arrivals) THEN 'rejected'
           WHEN winner.received_at < TIMESTAMP '2025-07-01' THEN 'already_stored'
           WHEN winner.arrival_id = batch.arrival_id THEN 'inserted'
           ELSE 'repeat_in_batch'
       END AS outcome
FROM performance_metrics AS batch
LEFT JOIN first_arrivals AS winner USING (collaboration_id, platform_id, metric_date)
WHERE batch.received_at >= TIMESTAMP '2025-07-01'

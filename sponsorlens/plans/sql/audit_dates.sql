SELECT table_name, found[1] AS rule, found[2] AS violations
FROM (
    SELECT 'campaigns', unnest([
        ('end_before_start', count(*) FILTER (end_date < start_date)),
        ('start_too_early', count(*) FILTER (year(start_date) < 2022)),
        ('end_too_late', count(*) FILTER (year(end_date) > 2025))
    ]) FROM campaigns
    UNION ALL
    SELECT 'performance_metrics', unnest([
        ('metric_too_early', count(*) FILTER (year(metric_date) < 2022)),
        ('metric_too_late', count(*) FILTER (year(metric_date) > 2025)),
        ('outside_campaign', count(*) FILTER (metric_date NOT BETWEEN start_date AND end_date))
    ])
    FROM performance_metrics
    LEFT JOIN collaborations USING (collaboration_id)
    LEFT JOIN campaigns USING (campaign_id)
) AS counts (table_name, found)

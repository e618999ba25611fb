-- uses: kpi_summary
SELECT false AS is_total, campaign_goal, count(*) AS row_count
FROM kpi_summary
GROUP BY campaign_goal
UNION ALL
SELECT true, NULL, count(*) FROM kpi_summary

-- uses: kpi_summary
SELECT platform_name, niche,
       count(DISTINCT collaboration_id) AS collaborations,
       (sum(cpl * 1000)::HUGEINT // count(cpl) * 0.001)::DECIMAL(18, 2) AS avg_cpl,
       min(cpl) AS min_cpl,
       max(cpl) AS max_cpl,
       (sum(lead_quality_score) * 1000 // count(lead_quality_score) * 0.001)::DECIMAL(18, 2)
           AS avg_lead_quality
FROM kpi_summary
WHERE cpl IS NOT NULL
GROUP BY ALL

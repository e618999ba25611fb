-- uses: kpi_summary
SELECT niche, industry,
       count(DISTINCT collaboration_id) AS collaborations,
       (sum(lead_quality_score) * 1000 // count(lead_quality_score) * 0.001)::DECIMAL(18, 2)
           AS avg_lead_quality,
       (sum(cpl * 1000)::HUGEINT // count(cpl) * 0.001)::DECIMAL(18, 2) AS avg_cpl,
       (sum(lead_conversion_rate * 1000)::HUGEINT // count(lead_conversion_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_lead_conversion_rate,
       sum(leads)::BIGINT AS total_leads
FROM kpi_summary
WHERE campaign_goal = 'Lead Generation' AND lead_quality_score IS NOT NULL
GROUP BY ALL

-- uses: kpi_summary
SELECT platform_name, niche, campaign_type,
       count(DISTINCT collaboration_id) AS collaborations,
       (sum(cpa * 1000)::HUGEINT // count(cpa) * 0.001)::DECIMAL(18, 2) AS avg_cpa,
       min(cpa) AS min_cpa,
       max(cpa) AS max_cpa,
       (sum(roas * 1000)::HUGEINT // count(roas) * 0.001)::DECIMAL(18, 2) AS avg_roas,
       (sum(conversion_rate * 1000)::HUGEINT // count(conversion_rate) * 0.001)::DECIMAL(18, 2)
           AS avg_conversion_rate
FROM kpi_summary
WHERE cpa IS NOT NULL
GROUP BY ALL

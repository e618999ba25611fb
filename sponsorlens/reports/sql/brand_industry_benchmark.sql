-- uses: kpi_summary
WITH per_brand AS (
    SELECT brand_id, brand_name, industry,
           sum(engagement_rate * 1000)::HUGEINT AS thousandths, count(*) AS days
    FROM kpi_summary
    WHERE engagement_rate IS NOT NULL
    GROUP BY ALL
)
SELECT brand_id, brand_name, industry,
       (thousandths // days * 0.001)::DECIMAL(18, 2) AS avg_engagement_rate,
       (sum(thousandths) OVER peers // sum(days) OVER peers * 0.001)::DECIMAL(18, 2)
           AS industry_engagement_rate,
       (avg_engagement_rate - industry_engagement_rate)::DECIMAL(18, 2) AS engagement_gap,
       rank() OVER (peers ORDER BY avg_engagement_rate DESC) AS industry_rank,
       count(*) OVER peers AS industry_brands
FROM per_brand
WINDOW peers AS (PARTITION BY industry)

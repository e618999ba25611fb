-- uses: kpi_summary
SELECT industry,
       count(*) AS campaign_count,
       if(count(DISTINCT budget) > 1 AND count(DISTINCT rate) > 1, corr(budget, rate), NULL)
           AS budget_engagement_corr,
       if(count(DISTINCT budget) > 1 AND count(DISTINCT seen) > 1, corr(budget, seen), NULL)
           AS budget_impressions_corr
FROM (
    SELECT industry, campaign_id, budget,
           sum(engagement_rate * 100)::HUGEINT / (100 * count(*)) AS rate,
           sum(impressions) AS seen
    FROM kpi_summary
    WHERE budget IS NOT NULL AND engagement_rate IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

SELECT namesakes.*, count(brand_id) OVER (PARTITION BY company_id) AS brand_count,
       brand_id, brand_name, industry
FROM (
    FROM parent_companies QUALIFY count(company_name) OVER (PARTITION BY company_name) > 1
) AS namesakes
LEFT JOIN brands USING (company_id)

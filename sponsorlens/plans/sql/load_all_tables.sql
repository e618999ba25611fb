-- uses: check_row_constraints
-- ok_<table> holds the rows that are not rejected, kept_<table> those that also win a unique key.
WITH ok_platforms AS (
    FROM platforms
    ANTI JOIN check_row_constraints ON table_name = 'platforms' AND row_id = platform_id
),
kept_platforms AS (SELECT min(platform_id) AS platform_id FROM ok_platforms GROUP BY platform_name),
ok_parent_companies AS (
    FROM parent_companies
    ANTI JOIN check_row_constraints ON table_name = 'parent_companies' AND row_id = company_id
),
ok_brands AS (
    FROM brands
    ANTI JOIN check_row_constraints ON table_name = 'brands' AND row_id = brand_id
    SEMI JOIN ok_parent_companies USING (company_id)
),
kept_brands AS (SELECT min(brand_id) AS brand_id FROM ok_brands GROUP BY brand_name, company_id),
ok_products AS (
    FROM products
    ANTI JOIN check_row_constraints ON table_name = 'products' AND row_id = product_id
    SEMI JOIN kept_brands USING (brand_id)
),
ok_creators AS (
    FROM creators ANTI JOIN check_row_constraints ON table_name = 'creators' AND row_id = creator_id
),
ok_creator_platforms AS (
    FROM creator_platforms
    SEMI JOIN ok_creators USING (creator_id)
    SEMI JOIN kept_platforms USING (platform_id)
),
ok_campaigns AS (
    FROM campaigns
    ANTI JOIN check_row_constraints ON table_name = 'campaigns' AND row_id = campaign_id
    SEMI JOIN kept_brands USING (brand_id)
    WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM ok_products)
),
ok_collaborations AS (
    FROM collaborations
    ANTI JOIN check_row_constraints ON table_name = 'collaborations' AND row_id = collaboration_id
    SEMI JOIN ok_campaigns USING (campaign_id)
    SEMI JOIN ok_creators USING (creator_id)
),
ok_collaboration_platforms AS (
    FROM collaboration_platforms
    SEMI JOIN ok_collaborations USING (collaboration_id)
    SEMI JOIN kept_platforms USING (platform_id)
),
ok_performance_metrics AS (
    SELECT collaboration_id, platform_id, metric_date
    FROM performance_metrics
    ANTI JOIN check_row_constraints ON table_name = 'performance_metrics' AND row_id = arrival_id
    SEMI JOIN ok_collaborations USING (collaboration_id)
    SEMI JOIN kept_platforms USING (platform_id)
),
counts (table_name, given, ok, kept) AS (
    SELECT 'platforms', count(*), (SELECT count(*) FROM ok_platforms),
           (SELECT count(*) FROM kept_platforms)
    FROM platforms
    UNION ALL
    SELECT 'parent_companies', count(*), (SELECT count(*) FROM ok_parent_companies),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_parent_companies))
    FROM parent_companies
    UNION ALL
    SELECT 'brands', count(*), (SELECT count(*) FROM ok_brands),
           (SELECT count(*) FROM kept_brands)
    FROM brands
    UNION ALL
    SELECT 'products', count(*), (SELECT count(*) FROM ok_products),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_products))
    FROM products
    UNION ALL
    SELECT 'creators', count(*), (SELECT count(*) FROM ok_creators),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_creators))
    FROM creators
    UNION ALL
    SELECT 'creator_platforms', count(*), (SELECT count(*) FROM ok_creator_platforms),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_creator_platforms))
    FROM creator_platforms
    UNION ALL
    SELECT 'campaigns', count(*), (SELECT count(*) FROM ok_campaigns),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_campaigns))
    FROM campaigns
    UNION ALL
    SELECT 'collaborations', count(*), (SELECT count(*) FROM ok_collaborations),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_collaborations))
    FROM collaborations
    UNION ALL
    SELECT 'collaboration_platforms', count(*), (SELECT count(*) FROM ok_collaboration_platforms),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_collaboration_platforms))
    FROM collaboration_platforms
    UNION ALL
    SELECT 'performance_metrics', count(*), (SELECT count(*) FROM ok_performance_metrics),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ok_performance_metrics))
    FROM performance_metrics
)
SELECT table_name, given AS input_rows, given - ok AS rejected_rows, ok - kept AS skipped_rows,
       kept AS loaded_rows
FROM counts

-- The columns of the ten schema tables, in order.
SELECT 'platforms' AS table_name, column_name, column_type, row_number() OVER () AS place
FROM (DESCRIBE FROM platforms)
UNION ALL
SELECT 'parent_companies', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM parent_companies)
UNION ALL
SELECT 'brands', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM brands)
UNION ALL
SELECT 'products', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM products)
UNION ALL
SELECT 'creators', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM creators)
UNION ALL
SELECT 'creator_platforms', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM creator_platforms)
UNION ALL
SELECT 'campaigns', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM campaigns)
UNION ALL
SELECT 'collaborations', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM collaborations)
UNION ALL
SELECT 'collaboration_platforms', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM collaboration_platforms)
UNION ALL
SELECT 'performance_metrics', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE FROM performance_metrics)

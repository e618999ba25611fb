-- Every value of the ten schema tables as text, null included.
SELECT *
FROM (
    SELECT 'platforms', * FROM (SELECT COLUMNS(*)::VARCHAR FROM platforms)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'parent_companies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM parent_companies)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'brands', * FROM (SELECT COLUMNS(*)::VARCHAR FROM brands)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'creators', * FROM (SELECT COLUMNS(*)::VARCHAR FROM creators)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'creator_platforms', * FROM (SELECT COLUMNS(*)::VARCHAR FROM creator_platforms)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaigns', * FROM (SELECT COLUMNS(*)::VARCHAR FROM campaigns)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'collaborations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM collaborations)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'collaboration_platforms', * FROM (SELECT COLUMNS(*)::VARCHAR FROM collaboration_platforms)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'performance_metrics', * FROM (SELECT COLUMNS(*)::VARCHAR FROM performance_metrics)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
) AS cells (table_name, column_name, cell)

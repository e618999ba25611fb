-- uses: kpi_summary
SELECT (SELECT count(*) FROM kpi_summary) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_summary)) AS header_line,
       count(*) AS empty_fields
FROM (SELECT COLUMNS(*)::VARCHAR FROM kpi_summary)
UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
WHERE coalesce(cell, '') = ''

-- uses: table_row_counts, table_columns, table_cells
SELECT table_name,
       row_count,
       (SELECT string_agg(column_name, ',' ORDER BY place) FROM table_columns
        WHERE table_name = exported.table_name) AS header_line,
       (SELECT count(*) FROM table_cells
        WHERE table_name = exported.table_name AND coalesce(cell, '') = '') AS empty_fields
FROM table_row_counts AS exported

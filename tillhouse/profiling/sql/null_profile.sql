WITH cells AS (
    SELECT 'click_export' AS table_name, *
    FROM {{profiling/period_clicks}} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transaction_export', *
    FROM {{profiling/period_orders}} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), all_columns AS (
    SELECT 'click_export' AS table_name, column_name FROM (DESCRIBE click_export)
    UNION ALL SELECT 'transaction_export', column_name FROM (DESCRIBE transaction_export)
)
SELECT table_name, column_name,
       count(cells.column_name) FILTER (coalesce(cell, '') IN {{sources/missing_words}}) AS missing_cells,
       count(cells.column_name) AS row_count
FROM all_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2

WITH cells AS (SELECT nullif(COLUMNS(*), '') FROM product_export),
typed AS (
    SELECT DISTINCT * REPLACE (try_cast(id AS BIGINT) AS id, try_cast(year AS INT) AS year)
    FROM cells
    WHERE regexp_full_match(id, ' *[+-]?[0-9]+ *') AND try_cast(id AS BIGINT) IS NOT NULL
      AND (year IS NULL OR (regexp_full_match(year, ' *[+-]?[0-9]+ *') AND try_cast(year AS INT) IS NOT NULL))
)
SELECT * FROM typed QUALIFY count(*) OVER (PARTITION BY id) = 1

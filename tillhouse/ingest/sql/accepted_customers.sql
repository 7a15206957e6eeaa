-- The typed rows of the customer export that a load accepts.
WITH cells AS (SELECT nullif(COLUMNS(*), '') FROM customer_export),
typed AS (
    SELECT DISTINCT * REPLACE (
        try_cast(customer_id AS BIGINT) AS customer_id,
        lower(username) AS username,
        lower(device_id) AS device_id,
        try_cast(birthdate AS DATE) AS birthdate,
        try_cast(first_join_date AS DATE) AS first_join_date,
        try_cast(home_location_lat AS DECIMAL(21, 18)) AS home_location_lat,
        try_cast(home_location_long AS DECIMAL(21, 18)) AS home_location_long
    )
    FROM cells
    WHERE regexp_full_match(customer_id, ' *[+-]?[0-9]+ *') AND try_cast(customer_id AS BIGINT) IS NOT NULL
      AND list_filter([username, device_id],
              lambda cell: NOT regexp_full_match(lower(cell), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')) = []
      AND list_filter([birthdate, first_join_date],
              lambda cell: cell <> coalesce(strftime(try_cast(cell AS DATE), '%Y-%m-%d'), '')) = []
      AND list_filter([home_location_lat, home_location_long],
              lambda cell: NOT regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                  OR (cell IS NOT NULL AND try_cast(cell AS DECIMAL(21, 18)) IS NULL)) = []
)
SELECT * FROM typed QUALIFY count(*) OVER (PARTITION BY customer_id) = 1

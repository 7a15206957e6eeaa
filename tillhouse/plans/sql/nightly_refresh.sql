SELECT *
FROM {{plans/mart_headlines}}
WHERE mart_date = DATE '2022-12-12'
  AND mart_date IN (SELECT check_date FROM {{quality/day_freshness}} WHERE first_missing IS NULL)

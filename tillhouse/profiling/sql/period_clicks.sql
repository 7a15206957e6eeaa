-- The rows of the click export whose time is valid and in the reporting period.
SELECT *
FROM click_export
WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
  AND try_cast(event_time[:10] AS DATE) BETWEEN '2022-06-01' AND '2022-12-31'

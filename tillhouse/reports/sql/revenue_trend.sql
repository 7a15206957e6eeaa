WITH sales AS (
    SELECT created_at::DATE AS sales_date, sum(total_amount) AS amount
    FROM raw_transactions
    WHERE payment_status = 'Success' AND created_at IS NOT NULL
    GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date FROM sales
), days AS (
    SELECT sales_date, coalesce(amount, 0)::BIGINT AS revenue FROM calendar LEFT JOIN sales USING (sales_date)
)
SELECT *,
       avg(revenue) OVER (ORDER BY sales_date ROWS 6 PRECEDING) AS mean_7d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', sales_date) ORDER BY sales_date)::BIGINT AS month_to_date,
       (revenue - lag(revenue, 7) OVER in_order) / nullif(lag(revenue, 7) OVER in_order, 0) AS week_change
FROM days
WINDOW in_order AS (ORDER BY sales_date)

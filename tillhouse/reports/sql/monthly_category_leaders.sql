WITH sales AS (
    SELECT date_trunc('month', created_at)::DATE AS sales_month, mastercategory AS category, product_id,
           coalesce(sum(amount), 0) AS revenue
    FROM {{reports/paid_items}}
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT sales_month, category,
       row_number() OVER (PARTITION BY sales_month, category ORDER BY revenue DESC, product_id)::INT AS product_rank,
       product_id, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY sales_month, category), 0) AS revenue_share
FROM sales
QUALIFY product_rank <= 3

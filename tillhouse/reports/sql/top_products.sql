WITH sales AS (
    SELECT product_id, productdisplayname AS product_name,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(amount), 0) AS total_revenue
    FROM {{reports/paid_items}}
    WHERE product_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id)::INT AS product_rank, *
FROM sales
QUALIFY product_rank <= 10

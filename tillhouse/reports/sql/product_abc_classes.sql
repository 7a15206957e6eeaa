WITH sales AS (
    SELECT product_id, sum(amount) AS revenue
    FROM {{reports/paid_items}}
    WHERE product_id IS NOT NULL
    GROUP BY 1
    HAVING revenue > 0
)
SELECT product_id, row_number() OVER ranking AS product_rank, revenue,
       (sum(revenue) OVER ranking)::DOUBLE / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(revenue) OVER ranking - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (sum(revenue) OVER ranking - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM sales
WINDOW ranking AS (ORDER BY revenue DESC, product_id)

SELECT (3 - grouping(mastercategory) - grouping(subcategory) - grouping(articletype))::INT AS depth,
       mastercategory AS category, subcategory AS sub_category, articletype AS article_type,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(amount), 0) AS total_revenue
FROM {{reports/paid_items}}
GROUP BY ROLLUP (mastercategory, subcategory, articletype)
HAVING count(*) > 0

WITH period_ratings AS (SELECT 0 AS period, * FROM ($build_ratings)),
grid AS (
    SELECT a.product_id, b.product_id AS other_product_id
    FROM ($product_range) a, ($product_range) b
)
SELECT product_id, other_product_id,
       if(product_id = other_product_id, 1, coalesce(similarity, 0)) AS similarity,
       coalesce(n_both, 0) AS n_both
FROM grid LEFT JOIN ($item_pairs_by_period) USING (product_id, other_product_id)

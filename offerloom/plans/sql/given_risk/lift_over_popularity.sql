WITH at_three AS (SELECT * FROM ($model_comparison) WHERE k = 3)
SELECT m.model_name, m.precision_at_k AS precision_at_3, m.ndcg_at_k AS ndcg_at_3,
       100 * (m.precision_at_k - b.precision_at_k) / (b.precision_at_k + 1e-9)
           AS precision_gain_pct,
       100 * (m.ndcg_at_k - b.ndcg_at_k) / (b.ndcg_at_k + 1e-9) AS ndcg_gain_pct,
       row_number() OVER (
           ORDER BY m.precision_at_k DESC,
               list_position(['popularity', 'user_cf', 'item_cf', 'hybrid'], m.model_name)
       ) = 1 AS is_best
FROM at_three m JOIN at_three b ON b.model_name = 'popularity'

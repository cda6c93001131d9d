WITH ratings AS ($train_ratings), lists AS (
    (WITH ranked AS ($popularity_ranking) SELECT 'popularity' AS model_name, * FROM ($judged_lists))
    UNION ALL
    (WITH ranked AS ($neighbour_ranking) SELECT 'user_cf', * FROM ($judged_lists))
    UNION ALL
    (WITH ranked AS ($item_ranking) SELECT 'item_cf', * FROM ($judged_lists))
    UNION ALL
    (WITH ranked AS ($hybrid_scores) SELECT 'hybrid', * FROM ($judged_lists))
), cut AS (
    SELECT *, [r FOR r IN hit_ranks IF r <= k] AS hits
    FROM lists, (VALUES (1), (3), (5)) AS cutoffs (k)
)
SELECT model_name, k, count(*) AS n_smes, sum(len(hits)) / k / count(*) AS precision_at_k,
       avg(coalesce(
           list_sum([1 / log2(r + 1) FOR r IN hits])
               / list_sum([1 / log2(n + 1) FOR r, n IN hits]), 0
       )) AS ndcg_at_k,
       avg(coalesce(list_sum([n / r FOR r, n IN hits]), 0) / least(k, len(relevant))) AS map_at_k
FROM cut
GROUP BY model_name, k

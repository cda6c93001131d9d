WITH ratings AS ($train_ratings),
ranked AS (SELECT * FROM ($neighbour_ranking) WHERE rank <= 10),
cut AS (
    SELECT *, [r FOR r IN hit_ranks IF r <= k] AS hits
    FROM ($judged_lists), (VALUES (1), (5), (10)) AS cutoffs (k)
)
SELECT k, count(*) AS n_smes, avg(len(hits) / k) AS precision_at_k,
       avg(len(hits) / len(relevant)) AS recall_at_k,
       avg(coalesce(
           list_sum([1 / log2(r + 1) FOR r IN hits])
               / list_sum([1 / log2(r + 2) FOR r IN range(least(k, len(hit_ranks)))]), 0
       )) AS ndcg_at_k,
       list_unique(flatten(list(recommended[:k]))) / (SELECT count(*) FROM ($product_range))
           AS coverage_at_k
FROM cut
GROUP BY k

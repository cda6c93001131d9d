WITH ratings AS ($train_ratings),
ranked AS (SELECT * FROM ($item_ranking) WHERE rank <= 10),
cut AS (
    SELECT *, [r FOR r IN hit_ranks IF r <= 5] AS hits,
           list_sum([1 / log2(r + 1) FOR r IN hit_ranks IF r <= 5]) AS gain,
           [1 / log2(r + 2) FOR r IN range(5)] AS discounts
    FROM ($judged_lists)
)
SELECT sme_id, relevant, recommended, len(hits) / 5 AS precision_at_5,
       len(hits) / len(relevant) AS recall_at_5,
       coalesce(list_sum([n / r FOR r, n IN hits]), 0) / least(5, len(relevant))
           AS average_precision,
       coalesce(gain / list_sum(discounts[:len(hit_ranks)]), 0) AS ndcg,
       coalesce(gain / list_sum(discounts[:len(relevant)]), 0) AS ndcg_standard
FROM cut

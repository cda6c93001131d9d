-- Reads ratings and neighbours (with n_neighbours). Every product the neighbours suggest, ranked.
WITH means AS (SELECT sme_id, avg(rating) AS mean FROM ratings GROUP BY ALL),
scores AS (
    SELECT n_neighbours, n.sme_id, r.product_id,
           least(5, greatest(1,
               min(own.mean) + sum(similarity * (r.rating - theirs.mean)) / sum(similarity)
           )) AS score,
           count(*)::INT AS n_similar, sum(r.rating) AS rating_sum
    FROM neighbours n
    JOIN ratings r ON r.sme_id = n.neighbour_id
    JOIN means own ON own.sme_id = n.sme_id
    JOIN means theirs ON theirs.sme_id = n.neighbour_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY n_neighbours, sme_id ORDER BY round(score, 9) DESC, product_id
)::INT AS rank
FROM scores ANTI JOIN ratings USING (sme_id, product_id)

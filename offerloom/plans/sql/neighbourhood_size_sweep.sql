WITH ratings AS ($train_ratings),
sizes (n_neighbours) AS (VALUES (5), (10), (20), (40)),
neighbours AS (SELECT * FROM ($ranked_neighbours) JOIN sizes ON rank <= n_neighbours),
offered AS (SELECT * FROM ($neighbour_vote) WHERE rank <= 3)
SELECT n_neighbours, count(DISTINCT sme_id) AS n_smes, count(*) FILTER (rank = 1) AS n_served,
       count(*) FILTER (list_contains(relevant, product_id)) AS n_hits,
       n_hits / (3 * n_smes) AS precision_at_3
FROM (SELECT * FROM ($evaluated_smes), sizes) LEFT JOIN offered USING (sme_id, n_neighbours)
GROUP BY n_neighbours

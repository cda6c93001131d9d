-- Reads ratings. The whole neighbour-based ranking of every SME.
WITH neighbours AS (SELECT *, 20 AS n_neighbours FROM ($ranked_neighbours) WHERE rank <= 20)
SELECT * FROM ($neighbour_vote)

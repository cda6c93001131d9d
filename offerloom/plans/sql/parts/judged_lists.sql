-- Reads ranked. Each evaluated SME's list, and the ranks at which it is right.
SELECT sme_id, relevant,
       coalesce(list(product_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS recommended,
       coalesce(list(rank ORDER BY rank) FILTER (list_contains(relevant, product_id)), [])
           AS hit_ranks
FROM ($evaluated_smes) LEFT JOIN ranked USING (sme_id)
GROUP BY sme_id, relevant

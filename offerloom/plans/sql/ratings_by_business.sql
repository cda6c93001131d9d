SELECT coalesce(canonical_sme_id, sme_id) AS canonical_sme_id, product_id, max(rating) AS rating,
       count(*) AS n_ids
FROM ($build_ratings) LEFT JOIN ($reregistered_smes) USING (sme_id)
GROUP BY 1, 2

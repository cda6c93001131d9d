SELECT product_id, other_product_id, n_both, n_both / greatest(1, n_smes) AS joint_share,
       if(product_id = other_product_id, 0, joint_share) AS cross_share
FROM ($item_similarity), (SELECT count(DISTINCT sme_id) AS n_smes FROM ($adoption_events))

SELECT sme_id, product_id, coalesce(f.rating, r.rating) AS rating,
       CASE WHEN f.rating IS NULL THEN 'log' WHEN r.rating IS NULL THEN 'added'
            ELSE 'replaced' END AS origin
FROM ($build_ratings) r FULL JOIN ($latest_feedback) f USING (sme_id, product_id)
WHERE f.rating IS DISTINCT FROM 0

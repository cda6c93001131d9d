WITH merged AS ($interaction_log_merge),
earlier AS ($build_ratings),
later AS (WITH product_interactions AS (SELECT * FROM merged) $build_ratings)
SELECT sme_id, product_id, earlier.rating AS old_rating, later.rating AS new_rating,
       CASE WHEN old_rating IS NULL THEN 'added' WHEN new_rating IS NULL THEN 'removed'
            WHEN new_rating > old_rating THEN 'raised' ELSE 'lowered' END AS change_kind
FROM earlier FULL JOIN later USING (sme_id, product_id)
WHERE earlier.rating IS DISTINCT FROM later.rating

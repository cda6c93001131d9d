-- The events that count as adoption, each with its rating.
SELECT *, least(5, greatest(1, coalesce(satisfaction_score, implied)))::DOUBLE AS rating
FROM product_interactions
JOIN (VALUES ('completed', 5), ('approved', 4), ('active', 3.5), ('defaulted', 2))
    AS types (interaction_type, implied) USING (interaction_type)
WHERE sme_id IS NOT NULL AND product_id IS NOT NULL

-- The last valid feedback on each pair.
SELECT sme_id, product_id, rating
FROM rating_feedback
WHERE rating = 0 OR rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY sme_id, product_id ORDER BY rated_at DESC, feedback_id DESC
) = 1

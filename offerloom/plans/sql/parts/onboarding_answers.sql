-- The requests of newcomers, one column per question.
SELECT request_id AS asker, n_wanted, sme_profile.*
FROM recommend_requests
WHERE sme_id IS NULL AND sme_profile IS NOT NULL

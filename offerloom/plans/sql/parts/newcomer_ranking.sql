-- The whole cold-start ranking of every onboarding request.
WITH answers AS ($onboarding_answers), askers AS ($answer_vectors), pool AS ($sme_vectors)
SELECT * RENAME (asker AS request_id) FROM ($look_alike_ranking)

WITH answers AS ($onboarding_answers)
SELECT asker AS request_id, features FROM ($answer_vectors)

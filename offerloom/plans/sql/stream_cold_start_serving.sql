SELECT asker AS request_id,
       coalesce(list(product_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS product_ids,
       coalesce(list(score ORDER BY rank) FILTER (rank IS NOT NULL), []) AS scores,
       coalesce(list(confidence ORDER BY rank) FILTER (rank IS NOT NULL), []) AS confidences
FROM ($onboarding_answers)
LEFT JOIN ($newcomer_ranking) r ON r.request_id = asker AND rank <= coalesce(n_wanted, 5)
GROUP BY asker

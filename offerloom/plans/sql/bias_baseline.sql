WITH training AS (SELECT 0 AS fold, * FROM ($build_ratings))
SELECT * EXCLUDE fold FROM ($fitted_biases)

-- Reads training and wanted (both with fold). The baseline's prediction for each wanted pair.
WITH biases AS ($fitted_biases)
SELECT w.*,
       least(5, greatest(1, g.bias + coalesce(s.bias, 0) + coalesce(p.bias, 0))) AS prediction,
       s.bias IS NOT NULL AS sme_known, p.bias IS NOT NULL AS product_known
FROM wanted w
JOIN biases g ON g.kind = 'global' AND g.fold = w.fold
LEFT JOIN biases s ON s.kind = 'sme' AND s.fold = w.fold AND s.entity_id = sme_id
LEFT JOIN biases p ON p.kind = 'product' AND p.fold = w.fold AND p.entity_id = product_id::VARCHAR

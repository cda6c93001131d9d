-- Each SME's scaled profile vector.
SELECT sme_id, list((x - low) / width ORDER BY place) AS features FROM ($sme_entries) GROUP BY ALL

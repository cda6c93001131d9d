-- Each SME's earliest registry row.
SELECT * FROM ($registry) QUALIFY record_no = min(record_no) OVER (PARTITION BY sme_id)

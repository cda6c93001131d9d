WITH cut AS (
    SELECT line_id, [
        nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NaN')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM crm_export_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}')
), good AS (
    SELECT * FROM cut
    WHERE regexp_full_match(f[1], '[+-]?\d+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND f[4] IS NOT NULL
      AND (f[3] IS NULL
           OR regexp_full_match(f[3], '[+-]?\d+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
      AND (f[5] IS NULL OR TRY_CAST(f[5] AS DATE)::VARCHAR = f[5])
      AND list_bool_and([
          x IS NULL OR regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?')
          FOR x IN [f[6], f[7], f[9]]
      ])
      AND (f[8] IS NULL
           OR regexp_full_match(f[8], '[+-]?\d+(\.0)?') AND TRY_CAST(f[8] AS INT) IS NOT NULL)
)
SELECT f[1]::BIGINT AS interaction_id, f[2] AS sme_id, f[3]::BIGINT AS product_id,
       f[4] AS interaction_type, f[5]::DATE AS interaction_date,
       f[6]::DOUBLE AS amount_requested_usd, f[7]::DOUBLE AS amount_approved_usd,
       f[8]::INT AS satisfaction_score, f[9]::DOUBLE AS repayment_rate_pct,
       f[10] AS reason_rejection, f[11] AS channel, line_id
FROM good
QUALIFY line_id = max(line_id) OVER (PARTITION BY interaction_id)

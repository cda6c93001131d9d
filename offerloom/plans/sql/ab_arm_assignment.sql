SELECT sme_id, CASE WHEN draw < 0.2 THEN 'popularity' WHEN draw < 0.8 THEN 'hybrid'
                    ELSE 'cold_start' END AS arm
FROM (
    SELECT DISTINCT sme_id,
           ('0x' || md5('offer_strategies|' || sme_id)[:8])::BIGINT / 2 ^ 32 AS draw
    FROM sme_profiles
)

WITH hot AS (
    SELECT sme_id, ['country_' || country, 'sector_' || sector, 'owner_sex_' || owner_sex] AS own
    FROM ($profiles)
), layout AS (
    SELECT list(name ORDER BY block, name) AS all_names
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS block, unnest(own) AS name FROM hot)
    WHERE name IS NOT NULL
)
SELECT sme_id, [list_contains(own, name)::INT FOR name IN all_names] AS indicators,
       [name FOR name IN own IF name IS NOT NULL] AS hot_columns
FROM hot, layout

SELECT attribute, value,
       if(attribute = 'country', value, array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN string_split_regex(value, '[_ ]')], ' '
       )) AS label,
       n_records, n_records / sum(n_records) OVER (PARTITION BY attribute) AS share,
       row_number() OVER (PARTITION BY attribute ORDER BY n_records DESC, value)::INT AS rank
FROM (
    SELECT attribute, value, count(*) AS n_records
    FROM sme_profiles UNPIVOT (value FOR attribute IN (country, sector))
    GROUP BY ALL
)

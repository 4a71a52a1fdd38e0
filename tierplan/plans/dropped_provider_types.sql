-- dropped_provider_types: the same result in plain SQL over the input tables.
SELECT e.Prscrbr_Type AS provider_type,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CAST(trunc(e.Tot_Clms) AS BIGINT)), 0) AS BIGINT) AS total_claims,
       (SELECT min(m.provider_type) FROM specialty_map m
        WHERE translate(trim(m.provider_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(e.Prscrbr_Type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS spelling_of
FROM prescriber_extract e
WHERE e.Prscrbr_Type IS NULL OR e.Prscrbr_Type NOT IN (SELECT provider_type FROM specialty_map)
GROUP BY e.Prscrbr_Type

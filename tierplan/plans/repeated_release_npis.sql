-- repeated_release_npis: the same result in plain SQL over the input tables.
WITH copies AS (
    SELECT Prscrbr_NPI, Prscrbr_Last_Org_Name, Prscrbr_First_Name, Prscrbr_State_Abrvtn, Prscrbr_Type,
           Tot_Clms, Tot_30day_Fills, count(*) AS c
    FROM prescriber_extract
    GROUP BY Prscrbr_NPI, Prscrbr_Last_Org_Name, Prscrbr_First_Name, Prscrbr_State_Abrvtn, Prscrbr_Type,
             Tot_Clms, Tot_30day_Fills
)
SELECT Prscrbr_NPI,
       CAST(sum(c) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       min(Tot_Clms) AS min_claims,
       max(Tot_Clms) AS max_claims,
       count(DISTINCT coalesce(Prscrbr_Type, chr(0))) > 1 AS type_changed
FROM copies
GROUP BY Prscrbr_NPI
HAVING sum(c) > 1

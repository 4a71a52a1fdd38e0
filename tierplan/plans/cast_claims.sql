-- cast_claims: the same result in plain SQL over the input tables.
SELECT Prscrbr_NPI, Tot_Clms, CAST(trunc(Tot_Clms) AS BIGINT) AS trx_count
FROM prescriber_extract
WHERE Tot_Clms IS NOT NULL

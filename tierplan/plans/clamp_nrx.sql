-- clamp_nrx: the same result in plain SQL over the input tables.
WITH steps AS (
    SELECT Prscrbr_NPI, Tot_30day_Fills,
           CAST(trunc(Tot_Clms) AS BIGINT) AS trx_count,
           coalesce(Tot_30day_Fills, CAST(trunc(Tot_Clms) AS BIGINT) * CAST(0.3 AS DOUBLE)) AS fills_used
    FROM prescriber_extract
    WHERE Tot_Clms IS NOT NULL
),
estimates AS (
    SELECT *, CAST(round_even(fills_used * CAST(0.22 AS DOUBLE), 0) AS BIGINT) AS nrx_estimate
    FROM steps
)
SELECT Prscrbr_NPI, trx_count, nrx_estimate,
       CAST(greatest(least(nrx_estimate, trx_count - 1), 1) AS BIGINT) AS nrx_count
FROM estimates

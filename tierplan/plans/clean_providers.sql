-- clean_providers: the same result in plain SQL over the input tables.
WITH cleaned AS (
    SELECT 'HCP' || CAST(e.Prscrbr_NPI AS VARCHAR) AS hcp_id,
           'Dr. ' || coalesce(e.Prscrbr_First_Name, '') || ' ' || coalesce(e.Prscrbr_Last_Org_Name, '') AS hcp_name,
           coalesce(r.region, 'South') AS region,
           m.specialty,
           CAST(trunc(e.Tot_Clms) AS BIGINT) AS trx_count,
           CAST(greatest(least(
               CAST(round_even(coalesce(e.Tot_30day_Fills, CAST(trunc(e.Tot_Clms) AS BIGINT) * CAST(0.3 AS DOUBLE))
                               * CAST(0.22 AS DOUBLE), 0) AS BIGINT),
               CAST(trunc(e.Tot_Clms) AS BIGINT) - 1), 1) AS BIGINT) AS nrx_count
    FROM prescriber_extract e
    JOIN specialty_map m ON e.Prscrbr_Type = m.provider_type
    LEFT JOIN state_regions r ON e.Prscrbr_State_Abrvtn = r.state_code
    WHERE e.Tot_Clms IS NOT NULL
)
SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count FROM cleaned

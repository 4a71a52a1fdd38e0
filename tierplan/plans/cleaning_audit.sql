-- cleaning_audit: the same result in plain SQL over the input tables.
WITH flagged AS (
    SELECT e.*, m.specialty IS NOT NULL AS kept_type, r.state_code IS NOT NULL AS state_listed,
           CAST(trunc(e.Tot_Clms) AS BIGINT) AS trx_count,
           CAST(round_even(coalesce(e.Tot_30day_Fills, CAST(trunc(e.Tot_Clms) AS BIGINT) * CAST(0.3 AS DOUBLE))
                           * CAST(0.22 AS DOUBLE), 0) AS BIGINT) AS e_nrx
    FROM prescriber_extract e
    LEFT JOIN specialty_map m ON e.Prscrbr_Type = m.provider_type
    LEFT JOIN state_regions r ON e.Prscrbr_State_Abrvtn = r.state_code
),
out_rows AS (SELECT * FROM flagged WHERE kept_type AND Tot_Clms IS NOT NULL)
SELECT CAST((SELECT count(*) FROM flagged) AS BIGINT) AS input_rows,
       CAST((SELECT count(*) FROM flagged WHERE NOT kept_type) AS BIGINT) AS type_dropped,
       CAST((SELECT count(*) FROM flagged WHERE kept_type AND Tot_Clms IS NULL) AS BIGINT) AS claims_dropped,
       CAST(count(*) AS BIGINT) AS output_rows,
       CAST(count(*) FILTER (WHERE Tot_30day_Fills IS NULL) AS BIGINT) AS imputed_fills,
       CAST(count(*) FILTER (WHERE e_nrx > trx_count - 1) AS BIGINT) AS capped,
       CAST(count(*) FILTER (WHERE least(e_nrx, trx_count - 1) < 1) AS BIGINT) AS floored,
       CAST(count(*) FILTER (WHERE NOT state_listed) AS BIGINT) AS default_region
FROM out_rows

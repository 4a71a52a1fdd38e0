-- default_region_states: the same result in plain SQL over the input tables.
SELECT e.Prscrbr_State_Abrvtn AS state,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(sum(CAST(trunc(e.Tot_Clms) AS BIGINT)) AS BIGINT) AS total_trx
FROM prescriber_extract e
JOIN specialty_map m ON e.Prscrbr_Type = m.provider_type
WHERE e.Tot_Clms IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_regions r WHERE r.state_code = e.Prscrbr_State_Abrvtn)
GROUP BY e.Prscrbr_State_Abrvtn

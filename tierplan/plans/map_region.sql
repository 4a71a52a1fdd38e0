-- map_region: the same result in plain SQL over the input tables.
SELECT e.Prscrbr_NPI, e.Prscrbr_State_Abrvtn, coalesce(r.region, 'South') AS region
FROM prescriber_extract e
LEFT JOIN state_regions r ON e.Prscrbr_State_Abrvtn = r.state_code

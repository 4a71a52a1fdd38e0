-- rejected_extract_rows: the same result in plain SQL over the input tables.
SELECT e.Prscrbr_NPI, e.Prscrbr_Last_Org_Name, e.Prscrbr_First_Name, e.Prscrbr_State_Abrvtn, e.Prscrbr_Type, e.Tot_Clms, e.Tot_30day_Fills,
       CASE WHEN m.specialty IS NULL THEN 'type_not_kept' ELSE 'missing_claims' END AS reject_reason
FROM prescriber_extract e
LEFT JOIN specialty_map m ON e.Prscrbr_Type = m.provider_type
WHERE m.specialty IS NULL OR e.Tot_Clms IS NULL

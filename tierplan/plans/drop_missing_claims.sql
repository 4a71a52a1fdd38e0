-- drop_missing_claims: the same result in plain SQL over the input tables.
SELECT Prscrbr_NPI, Prscrbr_Last_Org_Name, Prscrbr_First_Name, Prscrbr_State_Abrvtn, Prscrbr_Type, Tot_Clms, Tot_30day_Fills
FROM prescriber_extract
WHERE Tot_Clms IS NOT NULL

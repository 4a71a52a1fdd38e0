-- build_name: the same result in plain SQL over the input tables.
SELECT Prscrbr_NPI, Prscrbr_First_Name, Prscrbr_Last_Org_Name,
       'Dr. ' || coalesce(Prscrbr_First_Name, '') || ' ' || coalesce(Prscrbr_Last_Org_Name, '') AS hcp_name
FROM prescriber_extract

-- build_id: the same result in plain SQL over the input tables.
SELECT Prscrbr_NPI, 'HCP' || CAST(Prscrbr_NPI AS VARCHAR) AS hcp_id
FROM prescriber_extract

-- map_specialty: the same result in plain SQL over the input tables.
SELECT e.Prscrbr_NPI, e.Prscrbr_Type, m.specialty
FROM prescriber_extract e
LEFT JOIN specialty_map m ON e.Prscrbr_Type = m.provider_type

-- current_providers_stream: the same result in plain SQL over the input tables.
SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count FROM hcp_prescriptions_next
UNION ALL
SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count FROM hcp_prescriptions p
WHERE NOT EXISTS (SELECT 1 FROM hcp_prescriptions_next n WHERE n.hcp_id = p.hcp_id)

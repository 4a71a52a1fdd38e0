-- scan_providers: the same result in plain SQL over the input tables.
SELECT hcp_id, hcp_name, region, specialty,
       CAST(trx_count AS BIGINT) AS trx_count, CAST(nrx_count AS BIGINT) AS nrx_count
FROM hcp_prescriptions

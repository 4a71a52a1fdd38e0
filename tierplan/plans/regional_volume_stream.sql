-- regional_volume_stream: the same result in plain SQL over the input tables.
SELECT region,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(sum(trx_count) AS BIGINT) AS total_trx,
       CAST(sum(nrx_count) AS BIGINT) AS total_nrx
FROM hcp_prescriptions
GROUP BY region

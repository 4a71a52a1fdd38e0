-- competition_rank: the same result in plain SQL over the input tables.
SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
       CAST(rank() OVER (ORDER BY trx_count DESC) AS BIGINT) AS trx_rank,
           CAST(rank() OVER (ORDER BY nrx_count DESC) AS BIGINT) AS nrx_rank
FROM hcp_prescriptions

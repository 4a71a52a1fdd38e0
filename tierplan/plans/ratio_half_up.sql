-- ratio_half_up: the same result in plain SQL over the input tables.
SELECT hcp_id, trx_count, nrx_count,
       CASE WHEN trx_count = 0 THEN NULL ELSE CAST((2 * CAST(nrx_count AS HUGEINT) * 1000 + trx_count) // (2 * CAST(trx_count AS HUGEINT)) AS DOUBLE) / 1000 END AS nrx_to_trx_ratio
FROM hcp_prescriptions

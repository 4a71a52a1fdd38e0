-- ratio_half_even: the same result in plain SQL over the input tables.
SELECT hcp_id, trx_count, nrx_count,
       round_even(CAST(nrx_count AS DOUBLE) / NULLIF(trx_count, 0) * 1000, 0) / 1000 AS nrx_to_trx_ratio
FROM hcp_prescriptions

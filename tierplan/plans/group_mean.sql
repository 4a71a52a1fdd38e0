-- group_mean: the same result in plain SQL over the input tables.
SELECT specialty,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST((2 * CAST(sum(trx_count) AS HUGEINT) * 10 + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 10 END AS avg_half_up,
       round_even(CAST(sum(trx_count) AS DOUBLE) / NULLIF(count(*), 0) * 10, 0) / 10 AS avg_half_even
FROM hcp_prescriptions
GROUP BY specialty

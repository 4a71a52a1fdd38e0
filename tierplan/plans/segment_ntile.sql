-- segment_ntile: the same result in plain SQL over the input tables.
WITH tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM hcp_prescriptions
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
)
SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
       CASE WHEN trx_count = 0 THEN NULL ELSE CAST((2 * CAST(nrx_count AS HUGEINT) * 1000 + trx_count) // (2 * CAST(trx_count AS HUGEINT)) AS DOUBLE) / 1000 END AS nrx_to_trx_ratio,
       volume_tile, priority_tier, monthly_visit_target,
       CAST(rank() OVER (ORDER BY trx_count DESC) AS BIGINT) AS trx_rank,
           CAST(rank() OVER (ORDER BY nrx_count DESC) AS BIGINT) AS nrx_rank
FROM targets

-- tier_volume_bands: the same result in plain SQL over the input tables.
WITH tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM hcp_prescriptions
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
),
bands AS (
    SELECT volume_tile, priority_tier,
           CAST(count(*) AS BIGINT) AS hcp_count,
           min(trx_count) AS min_trx, max(trx_count) AS max_trx,
           CAST(sum(trx_count) AS BIGINT) AS total_trx
    FROM targets
    GROUP BY volume_tile, priority_tier
)
SELECT *, CAST(total_trx AS DOUBLE) / NULLIF(sum(total_trx) OVER (), 0) AS trx_share
FROM bands

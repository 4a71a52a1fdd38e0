-- share_of_total: the same result in plain SQL over the input tables.
WITH tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM hcp_prescriptions
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
),
summary AS (
    SELECT specialty,
           CAST(count(*) AS BIGINT) AS hcp_count,
           CAST(sum(trx_count) AS BIGINT) AS total_trx,
           CASE WHEN count(*) = 0 THEN NULL ELSE CAST((2 * CAST(sum(trx_count) AS HUGEINT) * 10 + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 10 END AS avg_trx_per_hcp,
           CAST(count(*) FILTER (WHERE volume_tile = 1) AS BIGINT) AS tier1_count
    FROM targets
    GROUP BY specialty
)
SELECT *,
       CAST(hcp_count AS DOUBLE) / NULLIF(sum(hcp_count) OVER (), 0) AS hcp_share,
       CAST(total_trx AS DOUBLE) / NULLIF(sum(total_trx) OVER (), 0) AS trx_share,
       CAST(tier1_count AS DOUBLE) / NULLIF(sum(tier1_count) OVER (), 0) AS tier1_share
FROM summary

-- decile_volume_profile: the same result in plain SQL over the input tables.
WITH tiles AS (
    SELECT trx_count, CAST(ntile(10) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM hcp_prescriptions
),
bands AS (
    SELECT volume_tile,
           CAST(count(*) AS BIGINT) AS hcp_count,
           min(trx_count) AS min_trx, max(trx_count) AS max_trx,
           CAST(sum(trx_count) AS BIGINT) AS total_trx
    FROM tiles
    GROUP BY volume_tile
),
shares AS (
    SELECT *, CAST(total_trx AS DOUBLE) / NULLIF(sum(total_trx) OVER (), 0) AS trx_share FROM bands
)
SELECT *,
       CAST(sum(total_trx) OVER (ORDER BY volume_tile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / NULLIF(sum(total_trx) OVER (), 0) AS cumulative_trx_share
FROM shares

-- regional_volume_bridge: the same result in plain SQL over the input tables.
WITH earlier AS (SELECT hcp_id, region, sum(trx_count) AS b FROM hcp_prescriptions GROUP BY ALL),
later AS (SELECT hcp_id, region, sum(trx_count) AS a FROM hcp_prescriptions_next GROUP BY ALL),
pairs AS (
    SELECT coalesce(e.hcp_id, l.hcp_id) AS hcp_id, coalesce(e.region, l.region) AS region, b, a,
           EXISTS (SELECT 1 FROM hcp_prescriptions p WHERE p.hcp_id = l.hcp_id) AS was,
           EXISTS (SELECT 1 FROM hcp_prescriptions_next p WHERE p.hcp_id = e.hcp_id) AS remains
    FROM earlier e FULL JOIN later l ON e.hcp_id = l.hcp_id AND e.region IS NOT DISTINCT FROM l.region
)
SELECT region,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS trx_before,
       CAST(coalesce(sum(a) FILTER (WHERE b IS NULL AND NOT was), 0) AS BIGINT) AS trx_new,
       CAST(coalesce(sum(a) FILTER (WHERE b IS NULL AND was), 0) AS BIGINT) AS trx_moved_in,
       CAST(coalesce(sum(a - b), 0) AS BIGINT) AS trx_changed,
       CAST(coalesce(sum(b) FILTER (WHERE a IS NULL AND remains), 0) AS BIGINT) AS trx_moved_out,
       CAST(coalesce(sum(b) FILTER (WHERE a IS NULL AND NOT remains), 0) AS BIGINT) AS trx_lost,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS trx_after
FROM pairs GROUP BY region

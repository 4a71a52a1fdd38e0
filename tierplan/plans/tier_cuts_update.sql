-- tier_cuts_update: the same result in plain SQL over the input tables.
WITH updated AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count FROM hcp_prescriptions_next
    UNION ALL
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count FROM hcp_prescriptions p
    WHERE NOT EXISTS (SELECT 1 FROM hcp_prescriptions_next n WHERE n.hcp_id = p.hcp_id)
),
earlier AS (SELECT trx_count, ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS tile FROM hcp_prescriptions),
later AS (SELECT trx_count, ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS tile FROM updated)
SELECT CAST(t.tile AS BIGINT) AS volume_tile,
       (SELECT count(*) FROM earlier e WHERE e.tile = t.tile) AS hcp_count_before,
       (SELECT min(trx_count) FROM earlier e WHERE e.tile = t.tile) AS min_trx_before,
       (SELECT max(trx_count) FROM earlier e WHERE e.tile = t.tile) AS max_trx_before,
       (SELECT count(*) FROM later l WHERE l.tile = t.tile) AS hcp_count_after,
       (SELECT min(trx_count) FROM later l WHERE l.tile = t.tile) AS min_trx_after,
       (SELECT max(trx_count) FROM later l WHERE l.tile = t.tile) AS max_trx_after
FROM range(1, 4) t(tile)

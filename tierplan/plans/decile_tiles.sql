-- decile_tiles: the same result in plain SQL over the input tables.
SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
       CAST(ntile(10) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
FROM hcp_prescriptions

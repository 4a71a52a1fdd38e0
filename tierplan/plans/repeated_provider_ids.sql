-- repeated_provider_ids: the same result in plain SQL over the input tables.
WITH copies AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count, count(*) AS c
    FROM hcp_prescriptions
    GROUP BY hcp_id, hcp_name, region, specialty, trx_count, nrx_count
)
SELECT hcp_id,
       CAST(sum(c) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       min(trx_count) AS min_trx,
       max(trx_count) AS max_trx
FROM copies
GROUP BY hcp_id
HAVING sum(c) > 1

-- tier_method_diff: the same result in plain SQL over the input tables.
WITH copies AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           row_number() OVER (PARTITION BY hcp_id, hcp_name, region, specialty, trx_count, nrx_count) AS copy_no,
           count(*) OVER () AS n
    FROM hcp_prescriptions
),
both_tiles AS (
    SELECT trx_count, n,
           ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST, copy_no ASC) AS ntile_tile,
           row_number() OVER (ORDER BY trx_count ASC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST, copy_no DESC) AS r
    FROM copies
)
SELECT CAST(ntile_tile AS BIGINT) AS ntile_tile,
       CAST(CASE WHEN n = 1 THEN 1 ELSE 4 - least(3, ((r - 1) * 3) // (n - 1) + 1) END AS BIGINT) AS qcut_tile,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(sum(trx_count) AS BIGINT) AS total_trx
FROM both_tiles
GROUP BY 1, 2

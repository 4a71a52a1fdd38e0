-- equal_volume_targets: the same result in plain SQL over the input tables.
WITH running AS (
    SELECT *, coalesce(sum(trx_count) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b,
           sum(trx_count) OVER () AS total
    FROM hcp_prescriptions
),
tiles AS (
    SELECT *, CAST(CASE WHEN total = 0 THEN 1 ELSE least(3, (3 * b) // total + 1) END AS BIGINT) AS volume_tile
    FROM running
)
SELECT t.hcp_id, t.hcp_name, t.region, t.specialty, t.trx_count, t.nrx_count, t.volume_tile, p.priority_tier,
       CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile

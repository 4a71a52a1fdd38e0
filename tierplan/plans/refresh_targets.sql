-- refresh_targets: the same result in plain SQL over the input tables.
WITH earlier_positions AS (
    SELECT hcp_id, row_number() OVER (ORDER BY trx_count ASC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS r,
           count(*) OVER () AS n
    FROM hcp_prescriptions
),
earlier AS (
    SELECT hcp_id, min(CASE WHEN n = 1 THEN 1 ELSE 4 - least(3, ((r - 1) * 3) // (n - 1) + 1) END) AS tile
    FROM earlier_positions GROUP BY hcp_id
),
later_positions AS (
    SELECT hcp_id, row_number() OVER (ORDER BY trx_count ASC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS r,
           count(*) OVER () AS n
    FROM hcp_prescriptions_next
),
later AS (
    SELECT hcp_id, min(CASE WHEN n = 1 THEN 1 ELSE 4 - least(3, ((r - 1) * 3) // (n - 1) + 1) END) AS tile
    FROM later_positions GROUP BY hcp_id
)
SELECT coalesce(e.hcp_id, l.hcp_id) AS hcp_id,
       CASE WHEN e.tile IS NULL THEN 'added' WHEN l.tile IS NULL THEN 'dropped'
            WHEN l.tile < e.tile THEN 'raised' ELSE 'lowered' END AS change,
       a.priority_tier AS old_tier, b.priority_tier AS new_tier,
       CAST(a.monthly_visit_target AS BIGINT) AS old_visits, CAST(b.monthly_visit_target AS BIGINT) AS new_visits
FROM earlier e FULL JOIN later l ON e.hcp_id IS NOT DISTINCT FROM l.hcp_id
LEFT JOIN tier_plan a ON a.volume_tile = e.tile
LEFT JOIN tier_plan b ON b.volume_tile = l.tile
WHERE e.tile IS DISTINCT FROM l.tile

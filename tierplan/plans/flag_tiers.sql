-- flag_tiers: the same result in plain SQL over the input tables.
WITH positions AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           row_number() OVER (ORDER BY trx_count ASC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS r,
           count(*) OVER () AS n
    FROM hcp_prescriptions
),
tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(CASE WHEN n = 1 THEN 1 ELSE 4 - least(3, ((r - 1) * 3) // (n - 1) + 1) END AS BIGINT) AS volume_tile
    FROM positions
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
)
SELECT hcp_id, trx_count, priority_tier,
       coalesce(priority_tier = 'Tier 1 - High Priority', false) AS is_tier1,
       coalesce(priority_tier = 'Tier 2 - Medium Priority', false) AS is_tier2,
       coalesce(priority_tier = 'Tier 3 - Low Priority', false) AS is_tier3
FROM targets

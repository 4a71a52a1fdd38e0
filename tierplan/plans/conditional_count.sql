-- conditional_count: the same result in plain SQL over the input tables.
WITH tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM hcp_prescriptions
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
)
SELECT specialty,
       CAST(count(*) FILTER (WHERE priority_tier = 'Tier 1 - High Priority') AS BIGINT) AS tier1_count,
       CAST(count(*) FILTER (WHERE priority_tier = 'Tier 2 - Medium Priority') AS BIGINT) AS tier2_count,
       CAST(count(*) FILTER (WHERE priority_tier = 'Tier 3 - Low Priority') AS BIGINT) AS tier3_count
FROM targets
GROUP BY specialty

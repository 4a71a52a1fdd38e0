-- region_specialty_workload: the same result in plain SQL over the input tables.
WITH tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM hcp_prescriptions
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
)
SELECT region, specialty,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(sum(trx_count) AS BIGINT) AS total_trx,
       CAST(count(*) FILTER (WHERE volume_tile = 1) AS BIGINT) AS tier1_count,
       CAST(count(*) FILTER (WHERE volume_tile = 2) AS BIGINT) AS tier2_count,
       CAST(count(*) FILTER (WHERE volume_tile = 3) AS BIGINT) AS tier3_count,
       CAST(sum(monthly_visit_target) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(sum(monthly_visit_target) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS estimated_reps_needed
FROM targets
GROUP BY region, specialty

-- sliced_dashboard: the same result in plain SQL over the input tables.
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
SELECT 'specialty_tier' AS level, specialty, priority_tier, CAST(NULL AS VARCHAR) AS region, CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CAST(coalesce(sum(monthly_visit_target), 0) AS DOUBLE) / 40 AS reps_needed
FROM targets GROUP BY specialty, priority_tier
UNION ALL
SELECT 'specialty', specialty, NULL, NULL, CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CAST(coalesce(sum(monthly_visit_target), 0) AS DOUBLE) / 40 AS reps_needed
FROM targets GROUP BY specialty
UNION ALL
SELECT 'region', NULL, NULL, region, CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CAST(coalesce(sum(monthly_visit_target), 0) AS DOUBLE) / 40 AS reps_needed
FROM targets GROUP BY region
UNION ALL
SELECT 'all', NULL, NULL, NULL, CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CAST(coalesce(sum(monthly_visit_target), 0) AS DOUBLE) / 40 AS reps_needed
FROM targets

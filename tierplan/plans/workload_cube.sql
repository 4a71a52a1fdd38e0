-- workload_cube: the same result in plain SQL over the input tables.
WITH tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM hcp_prescriptions
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
)
SELECT false AS by_region, false AS by_specialty, false AS by_tier, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS specialty, CAST(NULL AS VARCHAR) AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
UNION ALL
SELECT true AS by_region, false AS by_specialty, false AS by_tier, region AS region, CAST(NULL AS VARCHAR) AS specialty, CAST(NULL AS VARCHAR) AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
GROUP BY region
UNION ALL
SELECT false AS by_region, true AS by_specialty, false AS by_tier, CAST(NULL AS VARCHAR) AS region, specialty AS specialty, CAST(NULL AS VARCHAR) AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
GROUP BY specialty
UNION ALL
SELECT true AS by_region, true AS by_specialty, false AS by_tier, region AS region, specialty AS specialty, CAST(NULL AS VARCHAR) AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
GROUP BY region, specialty
UNION ALL
SELECT false AS by_region, false AS by_specialty, true AS by_tier, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS specialty, priority_tier AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
GROUP BY priority_tier
UNION ALL
SELECT true AS by_region, false AS by_specialty, true AS by_tier, region AS region, CAST(NULL AS VARCHAR) AS specialty, priority_tier AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
GROUP BY region, priority_tier
UNION ALL
SELECT false AS by_region, true AS by_specialty, true AS by_tier, CAST(NULL AS VARCHAR) AS region, specialty AS specialty, priority_tier AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
GROUP BY specialty, priority_tier
UNION ALL
SELECT true AS by_region, true AS by_specialty, true AS by_tier, region AS region, specialty AS specialty, priority_tier AS priority_tier,
       CAST(count(*) AS BIGINT) AS hcp_count,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS total_trx,
       CAST(coalesce(sum(nrx_count), 0) AS BIGINT) AS total_nrx,
       CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS total_visits,
       CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(coalesce(sum(monthly_visit_target), 0) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS reps_needed
FROM targets
GROUP BY region, specialty, priority_tier

-- rep_coverage_curve: the same result in plain SQL over the input tables.
WITH tiles AS (SELECT *, ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS tile FROM hcp_prescriptions),
running AS (
    SELECT region, trx_count,
           sum(p.monthly_visit_target) OVER w AS visits, sum(trx_count) OVER w AS trx, count(*) OVER w AS hcps,
           sum(p.monthly_visit_target) OVER (PARTITION BY region) AS all_visits,
           sum(trx_count) OVER (PARTITION BY region) AS all_trx
    FROM tiles t JOIN tier_plan p ON p.volume_tile = t.tile
    WINDOW w AS (PARTITION BY region ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST ROWS UNBOUNDED PRECEDING)
),
reps AS (
    SELECT region, unnest(range(1, CAST((all_visits + 39) // 40 AS BIGINT) + 1)) AS reps, all_trx
    FROM (SELECT DISTINCT region, all_visits, all_trx FROM running)
)
SELECT p.region, p.reps, CAST(max(r.hcps) AS BIGINT) AS covered_hcps, CAST(max(r.trx) AS BIGINT) AS covered_trx,
       CAST(max(r.trx) AS DOUBLE) / NULLIF(p.all_trx, 0) AS covered_trx_share
FROM reps p JOIN running r ON r.region IS NOT DISTINCT FROM p.region AND r.visits <= 40 * p.reps
GROUP BY p.region, p.reps, p.all_trx

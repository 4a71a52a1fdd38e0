-- headcount_reallocation: the same result in plain SQL over the input tables.
WITH earlier AS (
    SELECT region, sum(p.monthly_visit_target) AS visits
    FROM (SELECT region, ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS tile
          FROM hcp_prescriptions) t
    JOIN tier_plan p ON p.volume_tile = t.tile GROUP BY region
),
later AS (
    SELECT region, sum(p.monthly_visit_target) AS visits
    FROM (SELECT region, ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS tile
          FROM hcp_prescriptions_next) t
    JOIN tier_plan p ON p.volume_tile = t.tile GROUP BY region
),
regions AS (
    SELECT coalesce(e.region, l.region) AS region, coalesce(e.visits, 0) AS b, coalesce(l.visits, 0) AS a
    FROM earlier e FULL JOIN later l ON e.region IS NOT DISTINCT FROM l.region
),
shares AS (
    SELECT *, (SELECT (sum(b) + 39) // 40 FROM regions) AS heads,
           (SELECT sum(b) FROM regions) AS all_b, (SELECT sum(a) FROM regions) AS all_a
    FROM regions
),
turns AS (
    SELECT *, heads * b // all_b AS floor_b, heads * a // all_a AS floor_a,
           row_number() OVER (ORDER BY heads * b % all_b DESC, region ASC NULLS FIRST) AS turn_b,
           row_number() OVER (ORDER BY heads * a % all_a DESC, region ASC NULLS FIRST) AS turn_a
    FROM shares
),
reps AS (
    SELECT *, floor_b + CAST(turn_b <= heads - sum(floor_b) OVER () AS INT) AS reps_b,
           floor_a + CAST(turn_a <= heads - sum(floor_a) OVER () AS INT) AS reps_a
    FROM turns
)
SELECT region, CAST(b AS BIGINT) AS visits_before, CAST(a AS BIGINT) AS visits_after,
       CAST(reps_b AS BIGINT) AS reps_before, CAST(reps_a AS BIGINT) AS reps_after,
       CAST(reps_a - reps_b AS BIGINT) AS reps_change
FROM reps

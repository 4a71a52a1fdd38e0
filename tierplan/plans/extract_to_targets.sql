-- extract_to_targets: the same result in plain SQL over the input tables.
WITH cleaned AS (
    SELECT 'HCP' || CAST(e.Prscrbr_NPI AS VARCHAR) AS hcp_id,
           'Dr. ' || coalesce(e.Prscrbr_First_Name, '') || ' ' || coalesce(e.Prscrbr_Last_Org_Name, '') AS hcp_name,
           coalesce(r.region, 'South') AS region,
           m.specialty,
           CAST(trunc(e.Tot_Clms) AS BIGINT) AS trx_count,
           CAST(greatest(least(
               CAST(round_even(coalesce(e.Tot_30day_Fills, CAST(trunc(e.Tot_Clms) AS BIGINT) * CAST(0.3 AS DOUBLE))
                               * CAST(0.22 AS DOUBLE), 0) AS BIGINT),
               CAST(trunc(e.Tot_Clms) AS BIGINT) - 1), 1) AS BIGINT) AS nrx_count
    FROM prescriber_extract e
    JOIN specialty_map m ON e.Prscrbr_Type = m.provider_type
    LEFT JOIN state_regions r ON e.Prscrbr_State_Abrvtn = r.state_code
    WHERE e.Tot_Clms IS NOT NULL
),
positions AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           row_number() OVER (ORDER BY trx_count ASC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS r,
           count(*) OVER () AS n
    FROM cleaned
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
SELECT t.hcp_id, t.hcp_name, t.region, t.specialty, t.trx_count, t.nrx_count,
       CAST(rank() OVER (ORDER BY t.trx_count DESC) AS BIGINT) AS trx_rank,
           CAST(rank() OVER (ORDER BY t.nrx_count DESC) AS BIGINT) AS nrx_rank,
       t.volume_tile, t.priority_tier, t.monthly_visit_target,
       round_even(CAST(t.nrx_count AS DOUBLE) / NULLIF(t.trx_count, 0) * 1000, 0) / 1000 AS nrx_to_trx_ratio
FROM targets t

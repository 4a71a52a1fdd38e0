-- extract_to_regional_reps: the same result in plain SQL over the input tables.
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
tiles AS (
    SELECT hcp_id, hcp_name, region, specialty, trx_count, nrx_count,
           CAST(ntile(3) OVER (ORDER BY trx_count DESC, hcp_id ASC NULLS FIRST, nrx_count ASC NULLS FIRST, hcp_name ASC NULLS FIRST, region ASC NULLS FIRST, specialty ASC NULLS FIRST) AS BIGINT) AS volume_tile
    FROM cleaned
),
targets AS (
    SELECT t.*, p.priority_tier, CAST(p.monthly_visit_target AS BIGINT) AS monthly_visit_target
    FROM tiles t LEFT JOIN tier_plan p ON p.volume_tile = t.volume_tile
)
SELECT region,
           CAST(count(*) AS BIGINT) AS total_hcps,
           CAST(sum(trx_count) AS BIGINT) AS total_trx_volume,
           CAST(sum(nrx_count) AS BIGINT) AS total_nrx_volume,
           CAST(count(*) FILTER (WHERE volume_tile = 1) AS BIGINT) AS tier1_hcp_count,
           CAST(count(*) FILTER (WHERE volume_tile = 2) AS BIGINT) AS tier2_hcp_count,
           CAST(count(*) FILTER (WHERE volume_tile = 3) AS BIGINT) AS tier3_hcp_count,
           CAST(sum(monthly_visit_target) AS BIGINT) AS total_monthly_visits_required,
           CASE WHEN 40 = 0 THEN NULL ELSE CAST((2 * CAST(CAST(sum(monthly_visit_target) AS BIGINT) AS HUGEINT) * 100 + 40) // (2 * CAST(40 AS HUGEINT)) AS DOUBLE) / 100 END AS estimated_reps_needed
    FROM targets
    GROUP BY region

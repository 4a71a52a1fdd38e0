-- validate_input: the same result in plain SQL over the input tables.
SELECT 'hcp_id' AS column_name, true AS present, CAST(count(*) FILTER (WHERE hcp_id IS NULL) AS BIGINT) AS null_count, false AS blocking FROM hcp_prescriptions
UNION ALL
SELECT 'hcp_name' AS column_name, true AS present, CAST(count(*) FILTER (WHERE hcp_name IS NULL) AS BIGINT) AS null_count, false AS blocking FROM hcp_prescriptions
UNION ALL
SELECT 'region' AS column_name, true AS present, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_count, false AS blocking FROM hcp_prescriptions
UNION ALL
SELECT 'specialty' AS column_name, true AS present, CAST(count(*) FILTER (WHERE specialty IS NULL) AS BIGINT) AS null_count, false AS blocking FROM hcp_prescriptions
UNION ALL
SELECT 'trx_count' AS column_name, true AS present, CAST(count(*) FILTER (WHERE trx_count IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE trx_count IS NULL) > 0 AS blocking FROM hcp_prescriptions
UNION ALL
SELECT 'nrx_count' AS column_name, true AS present, CAST(count(*) FILTER (WHERE nrx_count IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE nrx_count IS NULL) > 0 AS blocking FROM hcp_prescriptions

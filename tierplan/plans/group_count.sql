-- group_count: the same result in plain SQL over the input tables.
SELECT region, CAST(count(*) AS BIGINT) AS hcp_count
FROM hcp_prescriptions
GROUP BY region

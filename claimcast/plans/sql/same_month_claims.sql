-- uses: claims_of_runs
SELECT fc_month, segment, report_month, sum(claim_count) AS claim_count
FROM claims_of_runs
WHERE lag_month = 0
GROUP BY ALL

-- uses: claims_of_runs
SELECT
    fc_month, segment, date_knowledge, tbl_source, claim_number, peril, claim_count,
    accident_month, report_month, lag_month
FROM claims_of_runs

-- uses: reviewed_claims
SELECT
    date_knowledge, tbl_source, claim_number, claim_key, peril, peril_group, claim_count,
    loss_date, accident_month, report_month, lag_month, cat
FROM reviewed_claims

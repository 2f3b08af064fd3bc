-- uses: reviewed_claims
SELECT
    tbl_source,
    claim_number,
    loss_date,
    if(claim_status = 'closed' AND total_incurred > 0, total_incurred / claim_count, NULL)
        AS actual_severity,
    loss_date < '2020-04-01' AS teaches
FROM reviewed_claims
WHERE date_knowledge = '2021-03-31' AND cat = 'N' AND loss_date IS NOT NULL AND claim_count > 0

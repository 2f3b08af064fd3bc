-- uses: weighted_claims
SELECT
    c.*,
    r.cat_ind,
    r.recoded_loss_date,
    r.coded_at,
    coalesce(r.recoded_loss_date, c.date_of_loss) AS loss_date,
    date_trunc('month', loss_date)::DATE AS accident_month,
    date_trunc('month', c.date_first_notice_of_loss)::DATE AS report_month,
    date_diff('month', accident_month, report_month)::INT AS lag_month,
    coalesce(c.peril IN ('wind', 'hail'), false) OR c.cat_code IS NOT NULL AS presumed_cat,
    if(coalesce(r.cat_ind, presumed_cat), 'Y', 'N') AS cat
FROM (
    SELECT *, if(tbl_source = 'tpa_padded', ltrim(claim_number, '0'), claim_number) AS claim_key
    FROM weighted_claims
) c
LEFT JOIN cat_coding r ON r.claim_number::VARCHAR = c.claim_key

-- uses: reviewed_claims
SELECT
    tbl_source,
    claim_number,
    cat_ind,
    coalesce(cat_ind IS NOT NULL AND coded_at < '2020-10-01 00:00:00+00', false) AS teaches
FROM reviewed_claims
WHERE date_knowledge = '2021-03-31'

-- uses: reviewed_claims
SELECT
    tbl_source, claim_number, loss_date,
    lag_month > 0 AS is_late, loss_date < '2020-04-01' AS teaches
FROM reviewed_claims
WHERE date_knowledge = '2021-03-31' AND cat = 'N' AND lag_month >= 0

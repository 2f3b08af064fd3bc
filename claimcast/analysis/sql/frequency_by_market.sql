-- uses: claims_of_runs, loaded_premiums
SELECT
    fc_month,
    segment,
    ['state_product', 'state', 'product', 'total'][grouping(state, product) + 1] AS level,
    state,
    product,
    coalesce(sum(claim_count), 0) AS reported_claims,
    coalesce(sum(exposure), 0) AS earned_exposure,
    reported_claims / nullif(earned_exposure::DOUBLE, 0) AS frequency
FROM (
    SELECT fc_month, segment, state, product, claim_count
    FROM claims_of_runs
    WHERE lag_month = 0 AND report_month BETWEEN '2019-01-01' AND date_knowledge
    UNION ALL BY NAME
    SELECT fc_month, segment, state, product, earned_exposure AS exposure
    FROM resolved_runs
    JOIN loaded_premiums ON date_knowledge = valuation_date
    WHERE accounting_month BETWEEN '2019-01-01' AND date_knowledge
)
GROUP BY fc_month, segment, CUBE (state, product)

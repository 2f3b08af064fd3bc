-- uses: premium_exposure_rollup, same_month_claims, policies_in_force
SELECT
    r.fc_month,
    r.segment,
    e.accounting_month,
    c.report_month,
    coalesce(c.claim_count, 0) AS reported_claims,
    e.earned_exposure,
    p.pif,
    reported_claims / nullif(e.earned_exposure::DOUBLE, 0) AS reported_freq_ee,
    reported_claims / nullif(p.pif, 0) AS reported_freq_pif
FROM resolved_runs r
JOIN premium_exposure_rollup e
    ON e.date_knowledge = r.valuation_date AND e.accounting_month <= r.valuation_date
LEFT JOIN same_month_claims c
    ON c.fc_month = r.fc_month AND c.segment = r.segment AND c.report_month = e.accounting_month
LEFT JOIN policies_in_force p ON p.fc_month = r.fc_month AND p.target_month = e.accounting_month

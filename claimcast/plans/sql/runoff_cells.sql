-- uses: ultimate_claim_counts
SELECT
    fc_month,
    segment,
    u.accident_month,
    p.lag_month,
    (u.accident_month + to_months(p.lag_month))::DATE AS report_month,
    u.ultimate_claim_count * p.percent_report_by_lag_month_select AS expected_claims,
    floor(expected_claims + 0.6::DOUBLE) AS claim_count_projection
FROM ultimate_claim_counts u
JOIN reporting_pattern p USING (fc_month, segment)
WHERE report_month >= date_trunc('month', fc_month)

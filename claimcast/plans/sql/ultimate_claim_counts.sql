-- uses: reported_by_accident_month, reporting_pattern
SELECT
    a.*,
    p.* EXCLUDE (fc_month, segment),
    round_even(a.claim_count / nullif(p.cumulative_percent_reported_by_lag_month, 0), 0)
        AS ultimate_claim_count
FROM reported_by_accident_month a
LEFT JOIN reporting_pattern p
    ON p.fc_month = a.fc_month AND p.segment = a.segment AND p.lag_month = a.accident_month_age

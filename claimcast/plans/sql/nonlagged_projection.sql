-- uses: frequency_stats, parsed_plan
SELECT
    fc_month,
    segment,
    report_month,
    pif,
    s.* EXCLUDE (fc_month, segment, months_used),
    pif * (avg_reported_freq_pif - std_reported_freq_pif) AS claim_count_projection_nonlagged_low,
    pif * avg_reported_freq_pif AS claim_count_projection_nonlagged_mid,
    pif * (avg_reported_freq_pif + std_reported_freq_pif) AS claim_count_projection_nonlagged_high
FROM frequency_stats s
JOIN parsed_plan ON plan_month = date_trunc('month', fc_month) AND report_month IS NOT NULL

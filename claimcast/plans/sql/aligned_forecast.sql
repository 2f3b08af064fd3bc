-- uses: aligned_pattern, reported_by_accident_month, reported_frequency, parsed_plan
WITH grossed_up AS (
    SELECT a.*, round_even(a.claim_count / nullif(s.by_lag, 0), 0) AS ultimate
    FROM reported_by_accident_month a
    LEFT JOIN aligned_pattern s
        ON s.fc_month = a.fc_month AND s.segment = a.segment AND s.lag_month = a.accident_month_age
), late_reports AS (
    SELECT
        fc_month,
        segment,
        (accident_month + to_months(lag_month))::DATE AS report_month,
        sum(floor(ultimate * at_lag + 0.6::DOUBLE)) AS late
    FROM grossed_up
    JOIN aligned_pattern USING (fc_month, segment)
    WHERE report_month >= date_trunc('month', fc_month)
    GROUP BY ALL
), levels AS (
    SELECT
        fc_month, segment, avg(reported_freq_pif) AS mean, stddev_samp(reported_freq_pif) AS spread
    FROM reported_frequency
    WHERE accounting_month >= '2019-01-01'
    GROUP BY ALL
)
SELECT
    fc_month,
    segment,
    report_month,
    coalesce(late, 0) AS claim_count_projection,
    pif * (mean - spread) + claim_count_projection AS claim_count_projection_low,
    pif * mean + claim_count_projection AS claim_count_projection_mid,
    pif * (mean + spread) + claim_count_projection AS claim_count_projection_high
FROM resolved_runs
JOIN parsed_plan ON plan_month = forecast_start AND report_month IS NOT NULL
LEFT JOIN levels USING (fc_month, segment)
LEFT JOIN late_reports USING (fc_month, segment, report_month)

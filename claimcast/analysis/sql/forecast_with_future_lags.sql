-- uses: nonlagged_projection, runoff_projection
WITH months AS (
    SELECT
        fc_month, segment, report_month,
        avg(claim_count_projection_nonlagged_mid) AS nonlagged_claims
    FROM nonlagged_projection
    WHERE day(report_month) = 1 AND report_month >= date_trunc('month', fc_month)
    GROUP BY ALL
), arrivals AS (
    SELECT
        fc_month,
        segment,
        (months.report_month + to_months(lag_month))::DATE AS report_month,
        sum(nonlagged_claims * percent_report_by_lag_month_select) AS weighted
    FROM months
    JOIN reporting_pattern USING (fc_month, segment)
    WHERE lag_month > 0
    GROUP BY ALL
)
SELECT
    months.*,
    coalesce(claim_count_projection, 0) AS runoff_claims,
    coalesce(weighted, 0) / nullif(percent_report_by_lag_month_select, 0) AS future_lag_claims,
    nonlagged_claims + runoff_claims + future_lag_claims AS total_claims
FROM months
LEFT JOIN runoff_projection USING (fc_month, segment, report_month)
LEFT JOIN arrivals USING (fc_month, segment, report_month)
LEFT JOIN (FROM reporting_pattern WHERE lag_month = 0) USING (fc_month, segment)

-- uses: lag_distribution
SELECT
    fc_month,
    segment,
    lag_month,
    claim_count / nullif(sum(claim_count) OVER run, 0) AS percent_report_by_lag_month_select,
    sum(claim_count) OVER (run ORDER BY lag_month) / nullif(sum(claim_count) OVER run, 0)
        AS cumulative_percent_reported_by_lag_month
FROM lag_distribution
JOIN resolved_runs USING (fc_month, segment)
WHERE lag_month <= horizon
WINDOW run AS (PARTITION BY fc_month, segment)

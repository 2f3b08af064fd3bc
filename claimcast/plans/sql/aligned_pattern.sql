-- uses: claims_of_runs
SELECT
    fc_month,
    segment,
    lag_month,
    sum(claim_count) / nullif(sum(sum(claim_count)) OVER run, 0) AS at_lag,
    sum(sum(claim_count)) OVER (run ORDER BY lag_month)
        / nullif(sum(sum(claim_count)) OVER run, 0) AS by_lag
FROM claims_of_runs
WHERE lag_month <= horizon
GROUP BY fc_month, segment, lag_month
WINDOW run AS (PARTITION BY fc_month, segment)

-- uses: claims_of_runs
WITH observed AS (
    SELECT *, least(date_diff('month', accident_month, date_knowledge), horizon) AS last_lag
    FROM claims_of_runs
    WHERE lag_month BETWEEN 0 AND last_lag
), grid AS (
    SELECT fc_month, segment, accident_month, unnest(range(last_lag + 1))::INT AS lag_month
    FROM (SELECT DISTINCT fc_month, segment, accident_month, last_lag FROM observed)
), cells AS (
    SELECT grid.*, coalesce(sum(claim_count), 0) AS incremental_claims
    FROM grid
    LEFT JOIN observed USING (fc_month, segment, accident_month, lag_month)
    GROUP BY ALL
)
SELECT
    *,
    sum(incremental_claims) OVER (PARTITION BY fc_month, segment, accident_month ORDER BY lag_month)
        AS cumulative_claims
FROM cells

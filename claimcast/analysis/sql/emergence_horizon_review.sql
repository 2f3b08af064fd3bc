-- uses: lag_distribution
SELECT
    fc_month,
    segment,
    horizon,
    total AS claim_count,
    sum(if(lag_month > horizon, weight, 0)) / total AS tail_share,
    min(lag_month) FILTER (20 * running >= 19 * total) AS lag_95,
    min(lag_month) FILTER (100 * running >= 99 * total) AS lag_99,
    max(lag_month) AS max_lag
FROM (
    SELECT
        fc_month, segment, lag_month, claim_count AS weight,
        sum(claim_count) OVER (PARTITION BY fc_month, segment) AS total,
        sum(claim_count) OVER (PARTITION BY fc_month, segment ORDER BY lag_month) AS running
    FROM lag_distribution
    WHERE lag_month IS NOT NULL AND claim_count IS NOT NULL
)
JOIN resolved_runs USING (fc_month, segment)
WHERE total > 0
GROUP BY fc_month, segment, horizon, total

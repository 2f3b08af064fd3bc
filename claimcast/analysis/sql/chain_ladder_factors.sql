-- uses: claim_count_triangle
WITH links AS (
    SELECT
        fc_month, segment, a.lag_month AS step,
        a.cumulative_claims AS earlier, b.cumulative_claims AS later
    FROM claim_count_triangle a
    JOIN claim_count_triangle b USING (fc_month, segment, accident_month)
    WHERE b.lag_month = a.lag_month + 1
), factors AS (
    SELECT
        fc_month, segment, step,
        sum(earlier) AS volume, coalesce(sum(later) / nullif(sum(earlier), 0), 1) AS factor
    FROM (SELECT fc_month, segment, unnest(range(horizon)) AS step FROM resolved_runs)
    LEFT JOIN links USING (fc_month, segment, step)
    GROUP BY ALL
)
SELECT
    factors.*,
    sum(earlier * (later / earlier - factor) ^ 2) / nullif(count(earlier) - 1, 0) AS variance
FROM factors
LEFT JOIN (FROM links WHERE earlier > 0) USING (fc_month, segment, step)
GROUP BY ALL

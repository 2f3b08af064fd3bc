-- uses: chain_ladder_factors
SELECT
    latest.*,
    (
        SELECT coalesce(product(factor), 1)
        FROM chain_ladder_factors f
        WHERE f.fc_month = latest.fc_month AND f.segment = latest.segment AND step >= last_lag
    ) AS factor_to_ultimate,
    reported_claims * (
        SELECT coalesce(product(factor), 1)
        FROM chain_ladder_factors f
        WHERE f.fc_month = latest.fc_month AND f.segment = latest.segment AND step >= last_lag
    ) AS ultimate_claims
FROM (
    SELECT
        fc_month, segment, accident_month,
        max(lag_month) AS last_lag, arg_max(cumulative_claims, lag_month) AS reported_claims
    FROM claim_count_triangle
    GROUP BY ALL
) latest

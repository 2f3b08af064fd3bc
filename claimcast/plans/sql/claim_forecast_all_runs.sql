-- uses: claim_forecast
SELECT
    fc_month,
    segment,
    coalesce(p.n, 0) AS pattern_rows,
    coalesce(u.n, 0) AS accident_months,
    reported_claims,
    ultimate_claims,
    runoff_claims,
    coalesce(f.n, 0) AS forecast_rows,
    forecast_low,
    forecast_mid,
    forecast_high
FROM resolved_runs
LEFT JOIN (
    SELECT fc_month, segment, count(*) AS n FROM reporting_pattern GROUP BY ALL
) p USING (fc_month, segment)
LEFT JOIN (
    SELECT
        fc_month, segment, count(*) AS n,
        sum(claim_count) AS reported_claims, sum(ultimate_claim_count) AS ultimate_claims
    FROM ultimate_claim_counts GROUP BY ALL
) u USING (fc_month, segment)
LEFT JOIN (
    SELECT fc_month, segment, sum(claim_count_projection) AS runoff_claims
    FROM runoff_projection GROUP BY ALL
) USING (fc_month, segment)
LEFT JOIN (
    SELECT
        fc_month, segment, count(*) AS n,
        sum(claim_count_projection_low) AS forecast_low,
        sum(claim_count_projection_mid) AS forecast_mid,
        sum(claim_count_projection_high) AS forecast_high
    FROM claim_forecast GROUP BY ALL
) f USING (fc_month, segment)

-- uses: claim_forecast
SELECT
    fc_month,
    segment,
    report_month,
    date_diff('month', fc_month, report_month)::INT AS months_ahead,
    claim_count_projection_mid,
    coalesce(reported, 0) AS actual_claims,
    actual_claims / nullif(claim_count_projection_mid, 0) AS actual_to_forecast,
    actual_claims BETWEEN claim_count_projection_low AND claim_count_projection_high AS within_band
FROM claim_forecast
LEFT JOIN (
    SELECT segment, report_month, sum(claim_count) AS reported
    FROM segment_claims
    WHERE date_knowledge = '2021-03-31'
    GROUP BY ALL
) USING (segment, report_month)
WHERE claim_count_projection_mid IS NOT NULL AND report_month < '2021-04-01'

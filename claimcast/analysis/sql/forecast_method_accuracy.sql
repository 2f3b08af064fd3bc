-- uses: forecast_with_future_lags, aligned_forecast
WITH months AS (
    SELECT
        fc_month, segment, report_month,
        avg(claim_count_projection_mid) AS mid,
        avg(claim_count_projection_mid - claim_count_projection) AS same_month
    FROM aligned_forecast
    WHERE day(report_month) = 1 AND report_month >= date_trunc('month', fc_month)
    GROUP BY ALL
), arrivals AS (
    SELECT
        fc_month, segment,
        (months.report_month + to_months(lag_month))::DATE AS report_month,
        sum(same_month * at_lag) AS weighted
    FROM months
    JOIN aligned_pattern USING (fc_month, segment)
    WHERE lag_month > 0
    GROUP BY ALL
), compared AS (
    SELECT
        segment,
        coalesce(reported, 0) AS actual,
        [
            nonlagged_claims + runoff_claims, total_claims,
            mid, mid + coalesce(weighted, 0) / nullif(at_lag, 0)
        ] AS predictions
    FROM forecast_with_future_lags
    JOIN months USING (fc_month, segment, report_month)
    JOIN (FROM aligned_pattern WHERE lag_month = 0) USING (fc_month, segment)
    LEFT JOIN arrivals USING (fc_month, segment, report_month)
    LEFT JOIN (
        SELECT segment, report_month, sum(claim_count) AS reported
        FROM segment_claims
        WHERE date_knowledge = '2021-03-31'
        GROUP BY ALL
    ) USING (segment, report_month)
    WHERE report_month < '2021-04-01' AND list_count(predictions) = 4
), variants (position, method, future_lags) AS (
    VALUES
        (1, 'established', false), (2, 'established', true),
        (3, 'aligned', false), (4, 'aligned', true)
)
SELECT
    segment,
    method,
    future_lags,
    count(*) AS months_tested,
    sum(predictions[position]) AS forecast_claims,
    sum(actual) AS actual_claims,
    forecast_claims / nullif(actual_claims, 0) - 1 AS bias,
    sum(abs(predictions[position] - actual)) / nullif(actual_claims, 0) AS absolute_error
FROM compared, variants
GROUP BY segment, method, future_lags

-- uses: resolved_runs
SELECT *, claim_rows > 0 AND segment_rows > 0 AND premium_rows > 0 AND plan_rows > 0 AS ready
FROM (
    SELECT
        *,
        (SELECT count(*) FROM claims WHERE date_knowledge = valuation_date) AS claim_rows,
        (
            SELECT count(*) FROM claims
            WHERE date_knowledge = valuation_date AND peril_group = segment
        ) AS segment_rows,
        (SELECT count(*) FROM premiums WHERE date_knowledge = valuation_date) AS premium_rows,
        (SELECT count(*) FROM finance_plan WHERE plan_month = forecast_start) AS plan_rows
    FROM resolved_runs
)

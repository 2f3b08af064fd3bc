SELECT DISTINCT
    fc_month,
    segment,
    date_trunc('month', fc_month)::DATE AS forecast_start,
    date_trunc('month', fc_month)::DATE - 1 AS valuation_date,
    if(segment = 'Water', 12, 18) AS horizon
FROM forecast_runs

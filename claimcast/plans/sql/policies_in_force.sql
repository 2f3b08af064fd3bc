-- uses: net_movements, resolved_runs
SELECT
    fc_month,
    target_month,
    sum(net)::BIGINT AS net_movement,
    (sum(sum(net)) OVER (PARTITION BY fc_month ORDER BY target_month))::BIGINT AS pif
FROM (SELECT DISTINCT fc_month, forecast_start FROM resolved_runs)
JOIN net_movements ON target_month <= forecast_start
GROUP BY fc_month, target_month

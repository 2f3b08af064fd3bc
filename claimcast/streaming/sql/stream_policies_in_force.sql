-- uses: net_movements
SELECT
    state,
    target_month,
    sum(net)::BIGINT AS net_movement,
    (sum(sum(net)) OVER (PARTITION BY state ORDER BY target_month))::BIGINT AS pif
FROM net_movements
WHERE target_month IS NOT NULL AND net IS NOT NULL
GROUP BY state, target_month

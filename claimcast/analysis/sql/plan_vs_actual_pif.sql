-- uses: parsed_plan, net_movements
SELECT *, actual_pif / nullif(planned_pif, 0) AS actual_to_plan
FROM (
    SELECT
        plan_month,
        report_month,
        pif AS planned_pif,
        (SELECT sum(net)::BIGINT FROM net_movements WHERE target_month <= report_month)
            AS actual_pif
    FROM parsed_plan
    WHERE status = 'ok' AND report_month < '2021-04-01'
)

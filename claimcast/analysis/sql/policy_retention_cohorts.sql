WITH group_months AS (
    SELECT *, last_day(cohort_month + to_months(months_since)) AS month_end
    FROM (
        SELECT
            policy_group_id,
            date_trunc('month', date_first_effective)::DATE AS cohort_month,
            unnest(range(date_diff('month', date_first_effective, DATE '2021-04-01')))::INT
                AS months_since
        FROM policy_groups
        WHERE date_first_effective <= '2021-03-31'
    )
)
SELECT
    cohort_month,
    months_since,
    count(DISTINCT g.policy_group_id) AS cohort_size,
    count(DISTINCT p.policy_group_id) AS active_groups,
    active_groups / cohort_size AS retention
FROM group_months g
LEFT JOIN policies p
    ON p.policy_group_id = g.policy_group_id
    AND p.date_effective <= month_end
    AND coalesce(p.date_end, 'infinity') > month_end
GROUP BY cohort_month, months_since

SELECT
    date_knowledge,
    level,
    CASE level
        WHEN 'month' THEN date_trunc('month', date_calendar_month_accounting_basis)::DATE
        WHEN 'year' THEN date_trunc('year', date_calendar_month_accounting_basis)::DATE
    END AS period_start,
    count(*) AS row_count,
    count(DISTINCT policy_id) AS policy_count
FROM premiums, unnest(['month', 'year', 'total']) AS levels (level)
WHERE policy_id IS NOT NULL
    AND date_calendar_month_accounting_basis IS NOT NULL
    AND earned_exposure > 0
    AND carrier != 'ostrevane'
GROUP BY ALL

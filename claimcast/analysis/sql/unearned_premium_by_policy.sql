SELECT
    *,
    sum(written_base - earned_base) OVER (PARTITION BY policy_id ORDER BY accounting_month)
        AS unearned_base
FROM (
    SELECT
        policy_id,
        date_calendar_month_accounting_basis AS accounting_month,
        sum(coalesce(written_base, 0)) AS written_base,
        sum(coalesce(earned_base, 0)) AS earned_base
    FROM premiums
    WHERE date_knowledge = '2021-03-31' AND policy_id IS NOT NULL AND accounting_month IS NOT NULL
    GROUP BY ALL
)

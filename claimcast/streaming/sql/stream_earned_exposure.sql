-- uses: loaded_premiums
SELECT
    date_knowledge,
    accounting_month,
    state,
    count(*) AS row_count,
    sum(l.earned_exposure) AS earned_exposure,
    sum(expense_load_digital::DECIMAL(20, 2) * l.earned_exposure) AS earned_expense_load
FROM loaded_premiums l
GROUP BY ALL

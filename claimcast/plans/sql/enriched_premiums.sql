-- uses: loaded_premiums
SELECT
    l.date_knowledge, l.policy_id, l.accounting_month, l.state, l.product, l.carrier,
    l.earned_base, l.earned_exposure, l.expense_load_digital, g.date_first_effective
FROM loaded_premiums l
LEFT JOIN policies p ON p.policy_id = l.policy_id
LEFT JOIN policy_groups g ON g.policy_group_id = p.policy_group_id

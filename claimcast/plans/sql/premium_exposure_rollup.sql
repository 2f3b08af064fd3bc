-- uses: loaded_premiums
SELECT
    date_knowledge,
    accounting_month,
    sum(written_cover - written_extras) AS written_prem_x_ebsl_x_policy_fees,
    sum(earned_cover - earned_extras) AS earned_prem_x_ebsl_x_policy_fees,
    sum(written_cover + written_policy_fee) AS written_prem_inc_ebsl_inc_pol_fees,
    sum(earned_cover + earned_policy_fee) AS earned_prem_inc_ebsl_inc_pol_fees,
    sum(written_extras) AS written_ebsl,
    sum(earned_extras) AS earned_ebsl,
    sum(COLUMNS('^(written|earned)_exposure$')),
    sum(COLUMNS('^(written|earned)_policy_fee$')),
    sum(expense_rate) AS written_expense_load,
    sum(expense_rate * earned_exposure) AS earned_expense_load
FROM (
    SELECT
        *,
        expense_load_digital::DECIMAL(20, 2) AS expense_rate,
        written_base::DECIMAL(24, 2) + written_total_optionals AS written_cover,
        earned_base::DECIMAL(24, 2) + earned_total_optionals AS earned_cover,
        written_optionals_equipment_breakdown::DECIMAL(24, 2) + written_optionals_service_line
            AS written_extras,
        earned_optionals_equipment_breakdown::DECIMAL(24, 2) + earned_optionals_service_line
            AS earned_extras
    FROM loaded_premiums
)
GROUP BY date_knowledge, accounting_month

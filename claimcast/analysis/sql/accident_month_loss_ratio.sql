-- uses: reviewed_claims, premium_exposure_rollup
SELECT
    * EXCLUDE (earned_expense_load),
    noncat_incurred / nullif(earned_premium::DOUBLE, 0) AS noncat_loss_ratio,
    (cat_incurred + noncat_incurred) / nullif(earned_premium::DOUBLE, 0) AS total_loss_ratio,
    earned_expense_load / nullif(earned_premium::DOUBLE, 0) AS expense_ratio
FROM (
    SELECT
        e.date_knowledge,
        e.accounting_month AS accident_month,
        e.earned_prem_x_ebsl_x_policy_fees AS earned_premium,
        e.earned_expense_load,
        coalesce(sum(total_incurred) FILTER (cat = 'Y'), 0) AS cat_incurred,
        coalesce(sum(total_incurred) FILTER (cat = 'N'), 0) AS noncat_incurred
    FROM premium_exposure_rollup e
    LEFT JOIN reviewed_claims c
        ON c.date_knowledge = e.date_knowledge AND c.accident_month = e.accounting_month
    WHERE e.accounting_month <= e.date_knowledge
    GROUP BY ALL
)

-- uses: ultimate_claim_counts, premium_exposure_rollup
SELECT
    fc_month,
    segment,
    accident_month,
    ultimate_claim_count,
    loss_ratio,
    earned_prem_x_ebsl_x_policy_fees AS earned_premium,
    loss_ratio * earned_premium AS ultimate_loss,
    ultimate_loss / nullif(ultimate_claim_count, 0) AS severity
FROM ultimate_claim_counts u
LEFT JOIN (
    SELECT segment, accident_month, avg(loss_ratio) AS loss_ratio
    FROM loss_ratio_picks
    WHERE NOT isnan(loss_ratio)
    GROUP BY ALL
) USING (segment, accident_month)
LEFT JOIN premium_exposure_rollup e
    ON e.date_knowledge = u.date_knowledge AND e.accounting_month = u.accident_month

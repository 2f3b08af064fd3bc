-- uses: ultimate_claim_counts, premium_exposure_rollup
WITH months AS (
    SELECT u.*, u.cumulative_percent_reported_by_lag_month AS reported_share, e.earned_exposure
    FROM ultimate_claim_counts u
    LEFT JOIN premium_exposure_rollup e
        ON e.date_knowledge = u.date_knowledge AND e.accounting_month = u.accident_month
), levels AS (
    SELECT
        fc_month,
        segment,
        sum(claim_count) / nullif(sum(earned_exposure * reported_share), 0) AS expected_frequency
    FROM months
    WHERE claim_count IS NOT NULL AND reported_share IS NOT NULL AND earned_exposure IS NOT NULL
    GROUP BY ALL
)
SELECT
    fc_month, segment, accident_month, claim_count, earned_exposure, expected_frequency,
    claim_count + expected_frequency * earned_exposure * (1 - reported_share) AS ultimate_claims
FROM months
LEFT JOIN levels USING (fc_month, segment)

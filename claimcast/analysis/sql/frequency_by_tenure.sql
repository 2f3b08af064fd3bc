-- uses: claims_of_runs, enriched_premiums
SELECT
    fc_month,
    segment,
    floor(date_diff('month', date_first_effective, month) / 12)::INT AS tenure_years,
    coalesce(sum(claim_count), 0) AS reported_claims,
    coalesce(sum(exposure), 0) AS earned_exposure,
    reported_claims / nullif(earned_exposure::DOUBLE, 0) AS frequency
FROM (
    SELECT fc_month, segment, date_first_effective, accident_month AS month, claim_count
    FROM claims_of_runs
    LEFT JOIN policies USING (policy_id)
    LEFT JOIN policy_groups USING (policy_group_id)
    WHERE accident_month <= date_knowledge
    UNION ALL BY NAME
    SELECT
        fc_month, segment, date_first_effective,
        accounting_month AS month, earned_exposure AS exposure
    FROM resolved_runs
    JOIN enriched_premiums ON date_knowledge = valuation_date
    WHERE accounting_month <= date_knowledge
)
GROUP BY fc_month, segment, tenure_years

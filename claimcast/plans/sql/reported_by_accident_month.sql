-- uses: claims_of_runs
SELECT
    fc_month,
    segment,
    date_knowledge,
    accident_month,
    date_diff('month', accident_month, date_knowledge)::INT AS accident_month_age,
    sum(claim_count) AS claim_count
FROM claims_of_runs
WHERE accident_month_age <= horizon
GROUP BY ALL

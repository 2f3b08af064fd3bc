-- uses: ultimate_claim_counts
SELECT
    fc_month,
    segment,
    accident_month,
    CASE
        WHEN accident_month > date_knowledge THEN 0
        ELSE ultimate_claim_count * (1 - cumulative_percent_reported_by_lag_month)
    END AS unreported_claims,
    average_cost,
    if(accident_month > date_knowledge, 0, unreported_claims * average_cost) AS reserve,
    accident_month > date_knowledge AS future_dated
FROM ultimate_claim_counts
LEFT JOIN (
    SELECT fc_month, segment, sum(total_incurred) / sum(claim_count) AS average_cost
    FROM claims_of_runs
    WHERE claim_status = 'closed'
        AND claim_count > 0
        AND total_incurred IS NOT NULL
        AND date_diff('month', accident_month, date_knowledge) <= horizon
    GROUP BY ALL
) USING (fc_month, segment)

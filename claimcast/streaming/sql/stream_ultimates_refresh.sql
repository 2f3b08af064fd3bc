-- uses: ultimate_claim_counts
SELECT
    fc_month, segment, accident_month, claim_count,
    cumulative_percent_reported_by_lag_month, ultimate_claim_count
FROM ultimate_claim_counts

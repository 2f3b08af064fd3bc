-- uses: ultimate_claim_counts
SELECT
    fc_month,
    segment,
    accident_month,
    ultimate_claim_count,
    lag(fc_month) OVER series AS previous_fc_month,
    ultimate_claim_count - lag(ultimate_claim_count) OVER series AS revision,
    first(ultimate_claim_count) OVER series AS first_ultimate
FROM ultimate_claim_counts
WHERE ultimate_claim_count IS NOT NULL
WINDOW series AS (PARTITION BY segment, accident_month ORDER BY fc_month)

-- uses: runoff_cells
SELECT
    fc_month,
    segment,
    report_month,
    coalesce(sum(claim_count_projection), 0) AS claim_count_projection
FROM runoff_cells
GROUP BY ALL

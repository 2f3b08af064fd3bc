-- uses: nonlagged_projection, runoff_projection
SELECT
    fc_month,
    segment,
    report_month,
    COLUMNS('^claim_count_projection_nonlagged'),
    claim_count_projection,
    claim_count_projection_nonlagged_low + claim_count_projection AS claim_count_projection_low,
    claim_count_projection_nonlagged_mid + claim_count_projection AS claim_count_projection_mid,
    claim_count_projection_nonlagged_high + claim_count_projection AS claim_count_projection_high
FROM nonlagged_projection
LEFT JOIN runoff_projection USING (fc_month, segment, report_month)

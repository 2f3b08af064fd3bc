-- uses: runoff_cells
SELECT
    fc_month,
    segment,
    accident_month,
    count(*) AS cell_count,
    sum(c.expected_claims) AS expected_claims,
    coalesce(sum(reported), 0) AS actual_claims,
    actual_claims / nullif(sum(c.expected_claims), 0) AS actual_to_expected
FROM runoff_cells c
LEFT JOIN (
    SELECT segment, accident_month, report_month, sum(claim_count) AS reported
    FROM segment_claims
    WHERE date_knowledge = '2021-03-31'
    GROUP BY ALL
) USING (segment, accident_month, report_month)
WHERE report_month < '2021-04-01'
GROUP BY fc_month, segment, accident_month

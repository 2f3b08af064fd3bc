-- uses: segment_claims
SELECT
    date_knowledge, segment, accident_month, report_month,
    count(*) AS row_count, coalesce(sum(claim_count), 0) AS claim_count
FROM segment_claims
GROUP BY ALL

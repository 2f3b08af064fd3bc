-- uses: weighted_claims
SELECT
    date_knowledge,
    peril,
    peril_group,
    mapped_peril,
    if(mapped_peril IS NULL, 'unmapped', if(mapped_peril = peril_group, 'agree', 'differ'))
        AS verdict,
    count(*) AS row_count,
    coalesce(sum(claim_count), 0) AS claim_count
FROM weighted_claims
LEFT JOIN (SELECT DISTINCT * FROM peril_map WHERE mapped_peril IS NOT NULL) ON raw_peril = peril
GROUP BY ALL

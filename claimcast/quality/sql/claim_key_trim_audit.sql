SELECT *
FROM (
    SELECT
        n.claim_number,
        leading_key,
        both_key,
        (SELECT count(*) FROM cat_coding r WHERE r.claim_number::VARCHAR = leading_key)
            AS leading_matches,
        (SELECT count(*) FROM cat_coding r WHERE r.claim_number::VARCHAR = both_key)
            AS both_matches,
        claim_rows,
        last_seen
    FROM (
        SELECT
            claim_number,
            regexp_replace(claim_number, '^0+', '') AS leading_key,
            regexp_replace(claim_number, '^0+|0+$', '', 'g') AS both_key,
            count(*) AS claim_rows,
            max(date_knowledge) AS last_seen
        FROM claims
        WHERE tbl_source = 'tpa_padded'
        GROUP BY ALL
    ) n
)
WHERE leading_key != both_key AND leading_matches + both_matches > 0

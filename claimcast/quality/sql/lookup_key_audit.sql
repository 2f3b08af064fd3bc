SELECT *, fact_rows * (lookup_rows - 1) AS extra_rows
FROM (
    SELECT
        'cat_coding' AS lookup,
        l.claim_number::VARCHAR AS lookup_key,
        count(*) AS lookup_rows,
        (
            SELECT count(*) FROM claims c
            WHERE if(c.tbl_source = 'tpa_padded', ltrim(c.claim_number, '0'), c.claim_number)
                = l.claim_number::VARCHAR
        ) AS fact_rows
    FROM cat_coding l
    GROUP BY l.claim_number
    UNION ALL
    SELECT 'peril_map', raw_peril, count(*), (SELECT count(*) FROM claims WHERE peril = raw_peril)
    FROM peril_map
    GROUP BY raw_peril
    UNION ALL
    SELECT
        'expense_loads',
        l.state || '|' || l.product || '|' || l.carrier,
        count(*),
        (
            SELECT count(*) FROM premiums p
            WHERE p.state = l.state AND p.product = l.product AND p.carrier = l.carrier
        )
    FROM expense_loads l
    GROUP BY l.state, l.product, l.carrier
)
WHERE lookup_key IS NOT NULL AND lookup_rows > 1

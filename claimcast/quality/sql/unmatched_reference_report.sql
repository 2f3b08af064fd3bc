WITH facts AS (
    SELECT 'claim_peril' AS link, date_knowledge, [peril] AS key FROM claims
    UNION ALL SELECT 'claim_policy', date_knowledge, [policy_id::VARCHAR] FROM claims
    UNION ALL SELECT 'premium_load', date_knowledge, [state, product, carrier] FROM premiums
    UNION ALL SELECT 'premium_policy', date_knowledge, [policy_id::VARCHAR] FROM premiums
), partners AS (
    SELECT 'claim_peril' AS link, [raw_peril] AS key FROM peril_map
    UNION SELECT 'claim_policy', [policy_id::VARCHAR] FROM policies
    UNION SELECT 'premium_load', [state, product, carrier] FROM expense_loads
    UNION SELECT 'premium_policy', [policy_id::VARCHAR] FROM policies
)
SELECT
    link,
    date_knowledge,
    count(*) AS row_count,
    count(*) FILTER (has_null) AS null_key_rows,
    count(*) FILTER (NOT has_null AND NOT found) AS unmatched_rows,
    count(DISTINCT key) FILTER (NOT has_null AND NOT found) AS unmatched_keys
FROM (
    SELECT f.*, list_count(f.key) < len(f.key) AS has_null, p.link IS NOT NULL AS found
    FROM facts f
    LEFT JOIN partners p ON p.link = f.link AND p.key = f.key
)
GROUP BY ALL

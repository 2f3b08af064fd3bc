SELECT
    tbl_source,
    claim_number,
    min(date_knowledge) AS first_seen,
    max(date_knowledge) AS last_seen,
    count(DISTINCT date_knowledge) AS snapshot_count,
    min(loaded_at) AS first_loaded_at,
    min(date_of_loss) FILTER (is_latest) AS date_of_loss,
    count(*) FILTER (is_latest AND claim_status = 'open') > 0 AS is_open
FROM (
    SELECT
        *,
        date_knowledge = max(date_knowledge) OVER (PARTITION BY tbl_source, claim_number)
            AS is_latest
    FROM claims
    WHERE tbl_source IS NOT NULL AND claim_number IS NOT NULL
)
GROUP BY ALL

-- uses: weighted_claims
WITH calendar AS (
    SELECT date_knowledge, row_number() OVER (ORDER BY date_knowledge) AS position
    FROM (SELECT DISTINCT date_knowledge FROM claims)
), states AS (
    SELECT
        tbl_source, claim_number, date_knowledge, position,
        min(date_of_loss) AS date_of_loss, min(peril) AS peril,
        min(cat_code) AS cat_code, sum(claim_count) AS claim_count
    FROM weighted_claims
    JOIN calendar USING (date_knowledge)
    WHERE tbl_source IS NOT NULL AND claim_number IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT
        * EXCLUDE (date_knowledge, position),
        min(date_knowledge) AS valid_from,
        max(position) AS last_position
    FROM (
        SELECT
            *,
            position - row_number() OVER (
                PARTITION BY tbl_source, claim_number, date_of_loss, peril, cat_code, claim_count
                ORDER BY position
            ) AS stretch
        FROM states
    )
    GROUP BY ALL
)
SELECT
    tbl_source, claim_number, valid_from, date_knowledge AS valid_to,
    date_of_loss, peril, cat_code, claim_count
FROM stretches
LEFT JOIN calendar ON position = last_position + 1

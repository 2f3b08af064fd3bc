WITH located AS (
    SELECT
        date_knowledge, policy_id, grid_x, grid_y, peril_group,
        date_of_loss, tbl_source, claim_number
    FROM claims
), gaps AS (
    SELECT
        *,
        date_of_loss - lag(date_of_loss) OVER (
            PARTITION BY date_knowledge, policy_id, grid_x, grid_y, peril_group
            ORDER BY date_of_loss
        ) AS gap
    FROM located
    WHERE COLUMNS(*) IS NOT NULL
), chains AS (
    SELECT
        *,
        count(*) FILTER (gap > 3) OVER (
            PARTITION BY date_knowledge, policy_id, grid_x, grid_y, peril_group
            ORDER BY date_of_loss
        ) AS chain
    FROM gaps
)
SELECT
    date_knowledge,
    policy_id,
    grid_x,
    grid_y,
    peril_group,
    min(date_of_loss) AS first_loss_date,
    max(date_of_loss) AS last_loss_date,
    count(DISTINCT (tbl_source, claim_number)) AS claim_total,
    count(DISTINCT tbl_source) AS source_total
FROM chains
GROUP BY date_knowledge, policy_id, grid_x, grid_y, peril_group, chain
HAVING claim_total > 1

-- uses: weighted_claims
WITH steps AS (
    SELECT date_knowledge AS later, lag(date_knowledge) OVER (ORDER BY date_knowledge) AS earlier
    FROM (SELECT DISTINCT date_knowledge FROM claims)
    QUALIFY earlier IS NOT NULL
), balances AS (
    SELECT
        date_knowledge, tbl_source, claim_number,
        coalesce(sum(claim_count), 0) AS weight, coalesce(sum(total_incurred), 0) AS incurred
    FROM weighted_claims
    WHERE tbl_source IS NOT NULL AND claim_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    later AS date_knowledge,
    CASE
        WHEN opening.weight IS NULL THEN 'added'
        WHEN closing.weight IS NULL THEN 'removed'
        WHEN opening.weight != closing.weight THEN 'reweighted'
        WHEN opening.incurred != closing.incurred THEN 'revalued'
        ELSE 'unchanged'
    END AS movement,
    earlier AS previous_knowledge,
    count(*) AS claim_total,
    coalesce(sum(opening.weight), 0) AS opening_weight,
    coalesce(sum(closing.weight), 0) AS closing_weight,
    coalesce(sum(opening.incurred), 0) AS opening_incurred,
    coalesce(sum(closing.incurred), 0) AS closing_incurred
FROM (FROM steps JOIN balances ON date_knowledge = earlier) opening
FULL JOIN (FROM steps JOIN balances ON date_knowledge = later) closing
    USING (earlier, later, tbl_source, claim_number)
GROUP BY ALL

-- uses: reviewed_claims
SELECT
    date_knowledge,
    cat_code,
    coalesce(sum(claim_count), 0) AS claim_count,
    coalesce(sum(total_incurred), 0) AS total_incurred,
    count(DISTINCT policy_id) AS policies_hit,
    count(DISTINCT state) AS states_hit,
    min(loss_date) AS first_loss_date,
    max(loss_date) AS last_loss_date
FROM reviewed_claims
WHERE cat = 'Y'
GROUP BY ALL

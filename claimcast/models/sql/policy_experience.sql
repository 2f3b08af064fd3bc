-- uses: reviewed_claims, loaded_premiums
SELECT policies.*, earned_exposure, coalesce(weight, 0) AS claim_count
FROM policies
JOIN (
    SELECT policy_id, sum(earned_exposure) AS earned_exposure
    FROM loaded_premiums
    WHERE date_knowledge = '2021-03-31'
    GROUP BY ALL
) USING (policy_id)
LEFT JOIN (
    SELECT policy_id, sum(claim_count) AS weight
    FROM reviewed_claims
    WHERE date_knowledge = '2021-03-31' AND cat = 'N' AND claim_count > 0
    GROUP BY ALL
) USING (policy_id)
WHERE earned_exposure > 0

-- uses: policy_experience
SELECT policy_id, earned_exposure, claim_count, date_effective < '2020-04-01' AS teaches
FROM policy_experience
WHERE date_effective IS NOT NULL

-- uses: claims_of_runs
SELECT
    fc_month,
    segment,
    (row_number() OVER (PARTITION BY fc_month, segment ORDER BY weight DESC, policy_group_id))::INT
        AS place,
    policy_group_id,
    weight AS claim_count,
    weight / nullif(total, 0) AS share
FROM (
    SELECT
        fc_month, segment, policy_group_id,
        sum(coalesce(claim_count, 0)) AS weight,
        sum(weight) OVER (PARTITION BY fc_month, segment) AS total
    FROM claims_of_runs
    LEFT JOIN policies USING (policy_id)
    GROUP BY fc_month, segment, policy_group_id
)
WHERE policy_group_id IS NOT NULL
QUALIFY place <= 10

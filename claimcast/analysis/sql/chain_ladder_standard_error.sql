-- uses: chain_ladder_ultimates
WITH steps AS (
    SELECT
        *,
        reported_claims * coalesce(
            product(factor) OVER (
                PARTITION BY fc_month, segment, accident_month
                ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ),
            1
        ) AS projected
    FROM chain_ladder_ultimates
    JOIN chain_ladder_factors USING (fc_month, segment)
    WHERE step >= last_lag
), terms AS (
    SELECT
        fc_month, segment, accident_month, step,
        CASE WHEN factor > 0 AND projected > 0 AND volume > 0
            THEN variance / factor ^ 2 * (1 / projected + 1 / volume)
        END AS term
    FROM steps
)
SELECT
    fc_month,
    segment,
    accident_month,
    ultimate_claims,
    if(count(term) = count(step), sqrt(ultimate_claims ^ 2 * coalesce(sum(term), 0)), NULL)
        AS standard_error
FROM chain_ladder_ultimates
LEFT JOIN terms USING (fc_month, segment, accident_month)
GROUP BY fc_month, segment, accident_month, ultimate_claims

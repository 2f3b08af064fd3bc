-- uses: reviewed_claims
SELECT c.*, m.mapped_peril AS segment
FROM reviewed_claims c
JOIN peril_map m ON m.raw_peril = c.peril
WHERE c.cat = 'N' AND m.mapped_peril IS NOT NULL

SELECT * REPLACE (if(isnan(claim_count), NULL, claim_count) AS claim_count)
FROM claims

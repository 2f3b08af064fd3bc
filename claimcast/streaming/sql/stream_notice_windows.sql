WITH notices AS (
    SELECT DISTINCT tbl_source, claim_number, state, peril_group, date_first_notice_of_loss
    FROM claims
), windows AS (
    SELECT state, peril_group, date_first_notice_of_loss - back::INT AS window_start, count(*) AS n
    FROM (FROM notices WHERE COLUMNS(*) IS NOT NULL), range(7) AS days (back)
    GROUP BY ALL
)
SELECT
    own.state, own.peril_group, own.window_start,
    own.n AS notices, coalesce(past.n, 0) AS previous_notices
FROM windows own
LEFT JOIN windows past
    ON past.state = own.state
    AND past.peril_group = own.peril_group
    AND past.window_start = own.window_start - 7

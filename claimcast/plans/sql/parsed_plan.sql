SELECT
    plan_month,
    planned AS report_month,
    amount AS pif,
    CASE WHEN planned IS NULL THEN 'bad_month' WHEN amount IS NULL THEN 'missing_pif' ELSE 'ok' END
        AS status
FROM (
    SELECT
        plan_month,
        trim(report_month, ' ') AS month_text,
        trim(pif, ' ') AS pif_text,
        CASE
            WHEN regexp_full_match(month_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(month_text, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(month_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(month_text, '%m/%d/%Y')::DATE
        END AS planned,
        if(regexp_full_match(pif_text, '-?[0-9]+([.][0-9]+)?'), try_cast(pif_text AS DOUBLE), NULL)
            AS amount
    FROM finance_plan
)

SELECT
    date_knowledge,
    peril_group,
    len(delays) AS row_count,
    delays[(len(delays) * 50 + 99) // 100] AS delay_p50,
    delays[(len(delays) * 90 + 99) // 100] AS delay_p90,
    delays[(len(delays) * 99 + 99) // 100] AS delay_p99
FROM (
    SELECT
        date_knowledge,
        peril_group,
        list_sort(list((date_first_notice_of_loss - date_of_loss)::INT)) AS delays
    FROM claims
    WHERE date_of_loss IS NOT NULL AND date_first_notice_of_loss IS NOT NULL
    GROUP BY ALL
)

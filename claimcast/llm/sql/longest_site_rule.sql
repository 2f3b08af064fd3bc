SELECT page_id, host, path, arg_max(site || start, length(site || start)) AS rule
FROM (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
LEFT JOIN (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
) AS rules (site, start) ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
GROUP BY page_id, host, path

-- Fetches by HTTP status.
WITH fetches AS (
    SELECT DISTINCT page_id, url, fetched_at, http_status, html IS NOT NULL AS has_html
    FROM parcel_pages
)
SELECT http_status,
       count(*) AS n_fetches,
       count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE NOT has_html) AS n_null_html,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM fetches
GROUP BY http_status

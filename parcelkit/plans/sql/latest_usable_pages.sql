-- Latest usable fetch per url with fetch counts.
WITH fetches AS (
    SELECT DISTINCT page_id, url, fetched_at, http_status, html IS NOT NULL AS has_html
    FROM parcel_pages
),
per_url AS (
    SELECT url,
           count(*) AS n_fetches,
           count(*) FILTER (WHERE http_status = 200 AND has_html) AS n_usable,
           max(fetched_at) AS last_fetched_at
    FROM fetches
    GROUP BY url
),
latest AS (
    SELECT url, page_id, fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rk
        FROM fetches
        WHERE http_status = 200 AND has_html
    )
    WHERE rk = 1
)
SELECT l.url, l.page_id, l.fetched_at, p.n_fetches, p.n_usable
FROM latest l JOIN per_url p USING (url)

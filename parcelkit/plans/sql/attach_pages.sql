-- Each worklist row's latest usable fetch.
WITH worklist AS (
    SELECT
        row_number() OVER (ORDER BY line_no) - 1 AS row_idx,
        line_no,
        regexp_replace(account_number, '[^\p{Nd}X]', '', 'g') AS parcel,
        tax_year AS year,
        'https://tax-inquiry.example.org/parcel/view/'
            || regexp_replace(account_number, '[^\p{Nd}X]', '', 'g') || '/' || tax_year AS url,
        township_code
    FROM parcel_listing
    WHERE regexp_replace(township_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('01', '02', '06', '11')
),
fetches AS (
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
SELECT w.row_idx, l.page_id, l.fetched_at, coalesce(p.n_fetches, 0) AS n_fetches
FROM worklist w
LEFT JOIN latest l ON l.url = w.url
LEFT JOIN per_url p ON p.url = w.url

-- (parcel, year) keys held more than once.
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
)
SELECT parcel, year, count(*) AS n_rows, min(row_idx) AS first_row_idx, max(row_idx) AS last_row_idx
FROM worklist
GROUP BY parcel, year
HAVING count(*) > 1

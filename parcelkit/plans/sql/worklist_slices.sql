-- Ten consecutive slices ending at floor(n * (i / 10)).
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
cuts AS (
    SELECT i, floor((SELECT count(*) FROM worklist)::DOUBLE * (i::DOUBLE / 10)) AS cut
    FROM range(1, 11) t(i)
)
SELECT w.row_idx, (1 + count(c.i))::INTEGER AS slice
FROM worklist w LEFT JOIN cuts c ON w.row_idx >= c.cut
GROUP BY w.row_idx

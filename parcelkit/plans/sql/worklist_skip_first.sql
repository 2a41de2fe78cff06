-- The worklist without the export's first data line.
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
    WHERE line_no > (SELECT min(line_no) FROM parcel_listing)
      AND regexp_replace(township_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('01', '02', '06', '11')
)
SELECT row_idx, line_no, parcel, year, url FROM worklist

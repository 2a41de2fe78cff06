-- Cleaned id and parsed year of every listing line.
SELECT
    line_no,
    parcel,
    year_int,
    (parcel IS NOT NULL AND parcel <> '' AND year_int IS NOT NULL) AS key_ok
FROM (
    SELECT
        line_no,
        regexp_replace(account_number, '[^\p{Nd}X]', '', 'g') AS parcel,
        CASE WHEN regexp_full_match(regexp_replace(tax_year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+')
             THEN TRY_CAST(regexp_replace(tax_year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS INTEGER) END AS year_int
    FROM parcel_listing
)

-- The record archive in the typed record schema.
SELECT
    parcel_number,
    CASE WHEN regexp_full_match(regexp_replace(year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS INTEGER) END AS year,
    parcel_address,
    owner,
    owner_address,
    sale_status,
    property_class,
    tax_status,
    TRY_CAST(regexp_replace(regexp_replace(net_taxable, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS net_taxable,
    TRY_CAST(regexp_replace(regexp_replace(tax_rate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(12,6)) AS tax_rate,
    TRY_CAST(regexp_replace(regexp_replace(total_tax, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS total_tax,
    township,
    TRY_CAST(regexp_replace(regexp_replace(acreage, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(12,4)) AS acreage,
    TRY_CAST(regexp_replace(regexp_replace(homesite_val, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS homesite_val,
    TRY_CAST(regexp_replace(regexp_replace(dwelling_val, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS dwelling_val,
    TRY_CAST(regexp_replace(regexp_replace(dept_rev_val, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS dept_rev_val,
    TRY_CAST(regexp_replace(regexp_replace(total_billed, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS total_billed,
    TRY_CAST(regexp_replace(regexp_replace(total_unpaid, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS total_unpaid
FROM record_archive

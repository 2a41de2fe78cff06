-- How each listing text column would read.
SELECT column_name, inferred_type, n_missing
FROM (
    SELECT 0 AS pos, 'tax_year' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (tax_year IS NULL OR tax_year = '' OR tax_year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((tax_year IS NULL OR tax_year = '' OR tax_year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(tax_year, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((tax_year IS NULL OR tax_year = '' OR tax_year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(tax_year, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (tax_year IS NULL OR tax_year = '' OR tax_year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM parcel_listing
    UNION ALL
    SELECT 1 AS pos, 'account_number' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (account_number IS NULL OR account_number = '' OR account_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((account_number IS NULL OR account_number = '' OR account_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(account_number, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((account_number IS NULL OR account_number = '' OR account_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(account_number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (account_number IS NULL OR account_number = '' OR account_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM parcel_listing
    UNION ALL
    SELECT 2 AS pos, 'township_code' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (township_code IS NULL OR township_code = '' OR township_code IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((township_code IS NULL OR township_code = '' OR township_code IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(township_code, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((township_code IS NULL OR township_code = '' OR township_code IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(township_code, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (township_code IS NULL OR township_code = '' OR township_code IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM parcel_listing
    UNION ALL
    SELECT 3 AS pos, 'owner_name' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (owner_name IS NULL OR owner_name = '' OR owner_name IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((owner_name IS NULL OR owner_name = '' OR owner_name IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(owner_name, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((owner_name IS NULL OR owner_name = '' OR owner_name IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(owner_name, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (owner_name IS NULL OR owner_name = '' OR owner_name IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM parcel_listing
    UNION ALL
    SELECT 4 AS pos, 'site_address' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (site_address IS NULL OR site_address = '' OR site_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((site_address IS NULL OR site_address = '' OR site_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(site_address, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((site_address IS NULL OR site_address = '' OR site_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(site_address, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (site_address IS NULL OR site_address = '' OR site_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM parcel_listing
)
ORDER BY pos

-- How each archive text column would read.
SELECT column_name, inferred_type, n_missing
FROM (
    SELECT 0 AS pos, 'parcel_number' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (parcel_number IS NULL OR parcel_number = '' OR parcel_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((parcel_number IS NULL OR parcel_number = '' OR parcel_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(parcel_number, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((parcel_number IS NULL OR parcel_number = '' OR parcel_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(parcel_number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (parcel_number IS NULL OR parcel_number = '' OR parcel_number IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 1 AS pos, 'year' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (year IS NULL OR year = '' OR year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((year IS NULL OR year = '' OR year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(year, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((year IS NULL OR year = '' OR year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(year, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (year IS NULL OR year = '' OR year IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 2 AS pos, 'parcel_address' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (parcel_address IS NULL OR parcel_address = '' OR parcel_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((parcel_address IS NULL OR parcel_address = '' OR parcel_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(parcel_address, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((parcel_address IS NULL OR parcel_address = '' OR parcel_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(parcel_address, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (parcel_address IS NULL OR parcel_address = '' OR parcel_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 3 AS pos, 'owner' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (owner IS NULL OR owner = '' OR owner IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((owner IS NULL OR owner = '' OR owner IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(owner, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((owner IS NULL OR owner = '' OR owner IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(owner, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (owner IS NULL OR owner = '' OR owner IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 4 AS pos, 'owner_address' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (owner_address IS NULL OR owner_address = '' OR owner_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((owner_address IS NULL OR owner_address = '' OR owner_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(owner_address, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((owner_address IS NULL OR owner_address = '' OR owner_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(owner_address, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (owner_address IS NULL OR owner_address = '' OR owner_address IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 5 AS pos, 'sale_status' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (sale_status IS NULL OR sale_status = '' OR sale_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((sale_status IS NULL OR sale_status = '' OR sale_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(sale_status, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((sale_status IS NULL OR sale_status = '' OR sale_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(sale_status, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (sale_status IS NULL OR sale_status = '' OR sale_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 6 AS pos, 'property_class' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (property_class IS NULL OR property_class = '' OR property_class IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((property_class IS NULL OR property_class = '' OR property_class IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(property_class, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((property_class IS NULL OR property_class = '' OR property_class IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(property_class, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (property_class IS NULL OR property_class = '' OR property_class IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 7 AS pos, 'tax_status' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (tax_status IS NULL OR tax_status = '' OR tax_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((tax_status IS NULL OR tax_status = '' OR tax_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(tax_status, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((tax_status IS NULL OR tax_status = '' OR tax_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(tax_status, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (tax_status IS NULL OR tax_status = '' OR tax_status IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 8 AS pos, 'net_taxable' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (net_taxable IS NULL OR net_taxable = '' OR net_taxable IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((net_taxable IS NULL OR net_taxable = '' OR net_taxable IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(net_taxable, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((net_taxable IS NULL OR net_taxable = '' OR net_taxable IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(net_taxable, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (net_taxable IS NULL OR net_taxable = '' OR net_taxable IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 9 AS pos, 'tax_rate' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (tax_rate IS NULL OR tax_rate = '' OR tax_rate IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((tax_rate IS NULL OR tax_rate = '' OR tax_rate IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(tax_rate, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((tax_rate IS NULL OR tax_rate = '' OR tax_rate IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(tax_rate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (tax_rate IS NULL OR tax_rate = '' OR tax_rate IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 10 AS pos, 'total_tax' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (total_tax IS NULL OR total_tax = '' OR total_tax IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((total_tax IS NULL OR total_tax = '' OR total_tax IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(total_tax, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((total_tax IS NULL OR total_tax = '' OR total_tax IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(total_tax, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (total_tax IS NULL OR total_tax = '' OR total_tax IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 11 AS pos, 'township' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (township IS NULL OR township = '' OR township IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((township IS NULL OR township = '' OR township IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(township, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((township IS NULL OR township = '' OR township IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(township, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (township IS NULL OR township = '' OR township IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 12 AS pos, 'acreage' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (acreage IS NULL OR acreage = '' OR acreage IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((acreage IS NULL OR acreage = '' OR acreage IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(acreage, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((acreage IS NULL OR acreage = '' OR acreage IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(acreage, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (acreage IS NULL OR acreage = '' OR acreage IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 13 AS pos, 'homesite_val' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (homesite_val IS NULL OR homesite_val = '' OR homesite_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((homesite_val IS NULL OR homesite_val = '' OR homesite_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(homesite_val, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((homesite_val IS NULL OR homesite_val = '' OR homesite_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(homesite_val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (homesite_val IS NULL OR homesite_val = '' OR homesite_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 14 AS pos, 'dwelling_val' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (dwelling_val IS NULL OR dwelling_val = '' OR dwelling_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((dwelling_val IS NULL OR dwelling_val = '' OR dwelling_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(dwelling_val, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((dwelling_val IS NULL OR dwelling_val = '' OR dwelling_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(dwelling_val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (dwelling_val IS NULL OR dwelling_val = '' OR dwelling_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 15 AS pos, 'dept_rev_val' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (dept_rev_val IS NULL OR dept_rev_val = '' OR dept_rev_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((dept_rev_val IS NULL OR dept_rev_val = '' OR dept_rev_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(dept_rev_val, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((dept_rev_val IS NULL OR dept_rev_val = '' OR dept_rev_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(dept_rev_val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (dept_rev_val IS NULL OR dept_rev_val = '' OR dept_rev_val IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 16 AS pos, 'total_billed' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (total_billed IS NULL OR total_billed = '' OR total_billed IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((total_billed IS NULL OR total_billed = '' OR total_billed IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(total_billed, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((total_billed IS NULL OR total_billed = '' OR total_billed IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(total_billed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (total_billed IS NULL OR total_billed = '' OR total_billed IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
    UNION ALL
    SELECT 17 AS pos, 'total_unpaid' AS column_name,
           CASE WHEN count(*) FILTER (WHERE (total_unpaid IS NULL OR total_unpaid = '' OR total_unpaid IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) = 0
                     AND coalesce(bool_and((total_unpaid IS NULL OR total_unpaid = '' OR total_unpaid IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(total_unpaid, '[+-]?[0-9]+')), false) THEN 'integer'
                WHEN coalesce(bool_and((total_unpaid IS NULL OR total_unpaid = '' OR total_unpaid IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')) OR regexp_full_match(total_unpaid, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), true) THEN 'floating'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (WHERE (total_unpaid IS NULL OR total_unpaid = '' OR total_unpaid IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')))::BIGINT AS n_missing
    FROM record_archive
)
ORDER BY pos

-- The first five lines of the export.
SELECT line_no, tax_year, account_number, township_code, owner_name, site_address
FROM parcel_listing
ORDER BY line_no
LIMIT 5

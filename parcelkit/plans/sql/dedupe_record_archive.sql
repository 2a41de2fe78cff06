-- Distinct archive rows with their copy counts.
SELECT parcel_number, year, parcel_address, owner, owner_address, sale_status, property_class, tax_status, net_taxable, tax_rate, total_tax, township, acreage, homesite_val, dwelling_val, dept_rev_val, total_billed, total_unpaid, count(*) AS n_copies
FROM record_archive
GROUP BY parcel_number, year, parcel_address, owner, owner_address, sale_status, property_class, tax_status, net_taxable, tax_rate, total_tax, township, acreage, homesite_val, dwelling_val, dept_rev_val, total_billed, total_unpaid

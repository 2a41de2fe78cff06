-- Column profile of the record archive as stored text.
SELECT column_name, count, n_unique, top, freq, mean, std, min, p25, p50, p75, max
FROM (
    SELECT 0 AS pos, 'parcel_number' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT parcel_number AS v, count(*) AS n FROM record_archive WHERE parcel_number IS NOT NULL GROUP BY parcel_number)
    UNION ALL
    SELECT 1 AS pos, 'year' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT year AS v, count(*) AS n FROM record_archive WHERE year IS NOT NULL GROUP BY year)
    UNION ALL
    SELECT 2 AS pos, 'parcel_address' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT parcel_address AS v, count(*) AS n FROM record_archive WHERE parcel_address IS NOT NULL GROUP BY parcel_address)
    UNION ALL
    SELECT 3 AS pos, 'owner' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT owner AS v, count(*) AS n FROM record_archive WHERE owner IS NOT NULL GROUP BY owner)
    UNION ALL
    SELECT 4 AS pos, 'owner_address' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT owner_address AS v, count(*) AS n FROM record_archive WHERE owner_address IS NOT NULL GROUP BY owner_address)
    UNION ALL
    SELECT 5 AS pos, 'sale_status' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT sale_status AS v, count(*) AS n FROM record_archive WHERE sale_status IS NOT NULL GROUP BY sale_status)
    UNION ALL
    SELECT 6 AS pos, 'property_class' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT property_class AS v, count(*) AS n FROM record_archive WHERE property_class IS NOT NULL GROUP BY property_class)
    UNION ALL
    SELECT 7 AS pos, 'tax_status' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT tax_status AS v, count(*) AS n FROM record_archive WHERE tax_status IS NOT NULL GROUP BY tax_status)
    UNION ALL
    SELECT 8 AS pos, 'net_taxable' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT net_taxable AS v, count(*) AS n FROM record_archive WHERE net_taxable IS NOT NULL GROUP BY net_taxable)
    UNION ALL
    SELECT 9 AS pos, 'tax_rate' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT tax_rate AS v, count(*) AS n FROM record_archive WHERE tax_rate IS NOT NULL GROUP BY tax_rate)
    UNION ALL
    SELECT 10 AS pos, 'total_tax' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT total_tax AS v, count(*) AS n FROM record_archive WHERE total_tax IS NOT NULL GROUP BY total_tax)
    UNION ALL
    SELECT 11 AS pos, 'township' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT township AS v, count(*) AS n FROM record_archive WHERE township IS NOT NULL GROUP BY township)
    UNION ALL
    SELECT 12 AS pos, 'acreage' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT acreage AS v, count(*) AS n FROM record_archive WHERE acreage IS NOT NULL GROUP BY acreage)
    UNION ALL
    SELECT 13 AS pos, 'homesite_val' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT homesite_val AS v, count(*) AS n FROM record_archive WHERE homesite_val IS NOT NULL GROUP BY homesite_val)
    UNION ALL
    SELECT 14 AS pos, 'dwelling_val' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT dwelling_val AS v, count(*) AS n FROM record_archive WHERE dwelling_val IS NOT NULL GROUP BY dwelling_val)
    UNION ALL
    SELECT 15 AS pos, 'dept_rev_val' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT dept_rev_val AS v, count(*) AS n FROM record_archive WHERE dept_rev_val IS NOT NULL GROUP BY dept_rev_val)
    UNION ALL
    SELECT 16 AS pos, 'total_billed' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT total_billed AS v, count(*) AS n FROM record_archive WHERE total_billed IS NOT NULL GROUP BY total_billed)
    UNION ALL
    SELECT 17 AS pos, 'total_unpaid' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT total_unpaid AS v, count(*) AS n FROM record_archive WHERE total_unpaid IS NOT NULL GROUP BY total_unpaid)
)
ORDER BY pos

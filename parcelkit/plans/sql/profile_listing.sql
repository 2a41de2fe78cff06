-- Column profile of the listing export.
SELECT column_name, count, n_unique, top, freq, mean, std, min, p25, p50, p75, max
FROM (
    SELECT 0 AS pos, 'line_no' AS column_name, count(line_no)::BIGINT AS count, NULL::BIGINT AS n_unique,
           NULL::VARCHAR AS top, NULL::BIGINT AS freq,
           avg(line_no::DOUBLE) AS mean, stddev_samp(line_no::DOUBLE) AS std, min(line_no::DOUBLE) AS min,
           quantile_cont(line_no::DOUBLE, 0.25) AS p25, quantile_cont(line_no::DOUBLE, 0.5) AS p50, quantile_cont(line_no::DOUBLE, 0.75) AS p75,
           max(line_no::DOUBLE) AS max
    FROM parcel_listing
    UNION ALL
    SELECT 1 AS pos, 'tax_year' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT tax_year AS v, count(*) AS n FROM parcel_listing WHERE tax_year IS NOT NULL GROUP BY tax_year)
    UNION ALL
    SELECT 2 AS pos, 'account_number' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT account_number AS v, count(*) AS n FROM parcel_listing WHERE account_number IS NOT NULL GROUP BY account_number)
    UNION ALL
    SELECT 3 AS pos, 'township_code' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT township_code AS v, count(*) AS n FROM parcel_listing WHERE township_code IS NOT NULL GROUP BY township_code)
    UNION ALL
    SELECT 4 AS pos, 'owner_name' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT owner_name AS v, count(*) AS n FROM parcel_listing WHERE owner_name IS NOT NULL GROUP BY owner_name)
    UNION ALL
    SELECT 5 AS pos, 'site_address' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
           first(v ORDER BY n DESC, v) AS top, max(n)::BIGINT AS freq,
           NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
           NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max
    FROM (SELECT site_address AS v, count(*) AS n FROM parcel_listing WHERE site_address IS NOT NULL GROUP BY site_address)
)
ORDER BY pos

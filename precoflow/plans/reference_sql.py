"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a standalone query over the input tables registered as views
under their own names (``fuel_quotes``, ``price_lines``, ``partial_lines``,
``file_listings``, ``download_log``). The test suite runs them in DuckDB and
compares with the Spark jobs. Jobs whose result depends on a sketch, on ZIP
or HTML parsing, or on Unicode decomposition have no entry here; they are
checked against brute-force Python instead.
"""

from __future__ import annotations

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHITESPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
MAIN_FUELS = "('GASOLINA', 'ETANOL', 'DIESEL', 'DIESEL S10')"
STATION_FUELS = "('GASOLINA', 'ETANOL', 'DIESEL')"
DIESELS = "('DIESEL', 'DIESEL S10')"

# fuel_quotes with the currency-rule price, the plain-rule price and the collection date.
PRICED_QUOTES = rf"""
priced AS (
  SELECT *,
    CASE WHEN regexp_matches(cp, '{NUMBER}') THEN TRY_CAST(cp AS DOUBLE) END AS price,
    CASE WHEN regexp_matches(pp, '{NUMBER}') THEN TRY_CAST(pp AS DOUBLE) END AS plain_price,
    CASE WHEN regexp_matches(collected_on, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
           THEN CAST(try_strptime(collected_on, '%d/%m/%Y') AS DATE)
         WHEN regexp_matches(collected_on, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           THEN CAST(try_strptime(collected_on, '%Y-%m-%d') AS DATE) END AS collected_date
  FROM (
    SELECT *,
      replace(regexp_replace(price_raw, 'R\$|\s', '', 'g'), ',', '.') AS cp,
      replace(trim(price_raw, {WHITESPACE}), ',', '.') AS pp
    FROM fuel_quotes
  ) t
)"""

# price_lines with each line split on ';', double quotes honoured.
SPLIT_LINES = r"""
split AS (
  SELECT file_name, line_no, line,
    CASE WHEN line = '' THEN CAST([] AS VARCHAR[]) ELSE list_transform(
      regexp_extract_all(';' || line, ';("(?:[^"]|"")*"[^;]*|[^;]*)', 1),
      lambda x: CASE WHEN regexp_matches(x, '^"(?:[^"]|"")*"')
                THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                     || regexp_extract(x, '^"(?:[^"]|"")*"(.*)$', 1)
                ELSE x END) END AS fields
  FROM price_lines
)"""

PRICE_COLUMNS = [
    "region", "state", "city", "station", "station_tax_id", "street", "street_no",
    "complement", "district", "zip_code", "product", "collected_on", "price_raw",
    "brand", "purchase_raw", "unit",
]
PRICE_HEADER = (
    "Regiao - Sigla;Estado - Sigla;Municipio;Revenda;CNPJ da Revenda;Nome da Rua;Numero Rua;"
    "Complemento;Bairro;Cep;Produto;Data da Coleta;Valor de Venda;Bandeira;Valor de Compra;"
    "Unidade de Medida"
)
NAMED_FIELDS = ", ".join(f"NULLIF(fields[{i + 1}], '') AS {c}" for i, c in enumerate(PRICE_COLUMNS))

# Data lines of the landed files: not line 1, not blank, not a repeated header.
DATA_LINES = rf"""
{SPLIT_LINES.strip()},
data AS (
  SELECT * FROM split
  WHERE line_no <> 1 AND NOT regexp_matches(line, '^\s*$')
    AND coalesce(fields[2] = 'Estado - Sigla', false) = false
)"""

# Partial records of the SP diesel map step.
SP_DIESEL_PARTIAL_ROWS = rf"""
{SPLIT_LINES.strip()},
mapped AS (
  SELECT file_name, line_no,
    upper(trim(fields[2], {WHITESPACE})) AS st,
    upper(fields[11]) AS prod,
    replace(trim(fields[13], {WHITESPACE}), ',', '.') AS p
  FROM split
  WHERE len(fields) >= 13 AND coalesce(fields[2] = 'Estado - Sigla', false) = false
),
partials AS (
  SELECT file_name, line_no, 'diesel_sp' AS key, TRY_CAST(p AS DOUBLE) AS total, CAST(1 AS BIGINT) AS n
  FROM mapped
  WHERE st = 'SP' AND prod LIKE '%DIESEL%' AND regexp_matches(p, '{NUMBER}')
)"""

PARTIAL_RECORDS = rf"""
stripped AS (SELECT task_id, trim(line, {WHITESPACE}) AS t FROM partial_lines),
parts AS (SELECT task_id, string_split(t, chr(9)) AS f FROM stripped WHERE t <> ''),
records AS (
  SELECT task_id, f[1] AS key, TRY_CAST(f[2] AS DOUBLE) AS total, TRY_CAST(f[3] AS BIGINT) AS n
  FROM parts
  WHERE len(f) = 3 AND regexp_matches(f[2], '{NUMBER}') AND regexp_matches(f[3], '^[+-]?[0-9]+$')
)"""

MERGED_PARTIAL_MEANS = rf"""
WITH {PARTIAL_RECORDS.strip()}
SELECT key, printf('%.2f', sum(total) / sum(n)) AS mean_text
FROM records GROUP BY key HAVING sum(n) <> 0"""

LISTING_WITH_PREVIOUS = r"""
l AS (SELECT DISTINCT dir, snapshot, path FROM file_listings),
mods AS (SELECT dir, snapshot, path, max(modified) AS modified FROM file_listings GROUP BY ALL),
s AS (
  SELECT dir, snapshot, lag(snapshot) OVER (PARTITION BY dir ORDER BY snapshot) AS prev
  FROM (SELECT DISTINCT dir, snapshot FROM l) x
),
fresh AS (
  SELECT l.dir, l.snapshot, l.path, m.modified FROM l
  JOIN s ON s.dir = l.dir AND s.snapshot = l.snapshot
  JOIN mods m ON m.dir = l.dir AND m.snapshot = l.snapshot AND m.path = l.path
  WHERE s.prev IS NOT NULL AND NOT suffix(l.path, '.crdownload')
    AND NOT EXISTS (SELECT 1 FROM l p WHERE p.dir = l.dir AND p.snapshot = s.prev AND p.path = l.path)
)"""

SQL: dict[str, str] = {}

SQL["base_quotes"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, city, station, district, product, price, brand FROM priced WHERE product IN {MAIN_FUELS}"""

SQL["clean_prices_currency"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT source_file, station_tax_id, product, collected_on, price_raw, price FROM priced"""

SQL["clean_prices_plain"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT source_file, station_tax_id, product, collected_on, price_raw, plain_price AS price
FROM priced WHERE plain_price IS NOT NULL"""

SQL["product_price_stats"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price, quantile_disc(price, 0.5) AS median_price,
       stddev_samp(price) AS stddev_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY product"""

SQL["product_price_stats_by_state"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price, quantile_disc(price, 0.5) AS median_price,
       stddev_samp(price) AS stddev_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY state, product"""

SQL["top_stations"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT station, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
WHERE state = 'SP' AND product IN {STATION_FUELS}
GROUP BY station ORDER BY mean_price DESC NULLS LAST, station ASC NULLS LAST LIMIT 3"""

SQL["top_state_product"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced WHERE product IN {DIESELS}
GROUP BY state, product
ORDER BY mean_price DESC NULLS LAST, state ASC NULLS LAST, product ASC NULLS LAST LIMIT 1"""

SQL["brand_max_price"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT brand, max(price) AS max_price FROM priced
WHERE state = 'SP' AND product IN {STATION_FUELS}
GROUP BY brand ORDER BY max_price DESC NULLS LAST, brand ASC NULLS LAST"""

SQL["brand_max_price_preview"] = f"""
WITH {PRICED_QUOTES.strip()},
b AS (
  SELECT brand, max(price) AS max_price FROM priced
  WHERE state = 'SP' AND product IN {STATION_FUELS} GROUP BY brand
)
SELECT CAST(row_number() OVER (ORDER BY max_price DESC NULLS LAST, brand ASC NULLS LAST) AS INTEGER) AS line,
       brand, max_price
FROM b ORDER BY line LIMIT 20"""

DIESEL_CITY_MEANS = f"""
WITH {PRICED_QUOTES.strip()},
c AS (
  SELECT city, count(*) AS quotes, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product = 'DIESEL' AND price IS NOT NULL GROUP BY city
)"""

SQL["most_expensive_city"] = f"""{DIESEL_CITY_MEANS}
SELECT city, mean_price FROM c ORDER BY mean_price DESC, city ASC NULLS LAST LIMIT 1"""

SQL["cheapest_city"] = f"""{DIESEL_CITY_MEANS}
SELECT city, mean_price FROM c ORDER BY mean_price ASC, city ASC NULLS LAST LIMIT 1"""

SQL["diesel_city_ranking"] = f"""{DIESEL_CITY_MEANS}
SELECT city, quotes, mean_price,
  CAST(row_number() OVER (ORDER BY mean_price DESC, city ASC NULLS LAST) AS INTEGER) AS rank_high,
  CAST(row_number() OVER (ORDER BY mean_price ASC, city ASC NULLS LAST) AS INTEGER) AS rank_low
FROM c"""

SQL["top_districts"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT district, product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
WHERE city = 'RECIFE' AND product IN {DIESELS}
GROUP BY district, product
ORDER BY mean_price DESC NULLS LAST, district ASC NULLS LAST, product ASC LIMIT 3"""

SQL["station_product_mean"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT station_tax_id, product, count(*) AS quotes, count(price) AS priced, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY station_tax_id, product"""

SQL["state_product_mean"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, product, count(*) AS quotes, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY state, product"""

SQL["city_product_mean"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, city, product, count(*) AS quotes, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY state, city, product"""

SQL["state_product_median"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, product, count(price) AS priced, quantile_disc(price, 0.5) AS median_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY state, product"""

SQL["station_price_spread"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT station_tax_id, product, count(*) AS priced, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, max(price) AS max_price
FROM priced WHERE product IN {MAIN_FUELS} AND price IS NOT NULL GROUP BY station_tax_id, product"""

SQL["state_brand_max_price"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, brand, max(price) AS max_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY state, brand"""

SQL["top_stations_per_state"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT state, station, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product IN {STATION_FUELS} GROUP BY state, station
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY state
    ORDER BY mean_price DESC NULLS LAST, station ASC NULLS LAST) AS rn FROM m
)
SELECT state, CAST(rn AS INTEGER) AS rank, station, mean_price FROM r WHERE rn <= 3"""

SQL["cheapest_stations_per_city"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT state, city, product, station_tax_id, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL GROUP BY state, city, product, station_tax_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY state, city, product
    ORDER BY mean_price ASC, station_tax_id ASC NULLS LAST) AS rn FROM m
)
SELECT state, city, product, CAST(rn AS INTEGER) AS rank, station_tax_id, mean_price FROM r WHERE rn <= 3"""

SQL["station_rank_in_state"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT state, product, station_tax_id, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL GROUP BY state, product, station_tax_id
)
SELECT state, product, station_tax_id, mean_price,
  CAST(rank() OVER (PARTITION BY state, product ORDER BY mean_price DESC) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY state, product) AS stations
FROM m"""

SQL["cheapest_city_per_state"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT state, city, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product = 'DIESEL' AND price IS NOT NULL GROUP BY state, city
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_price ASC, city ASC NULLS LAST) AS rn FROM m
)
SELECT state, city, mean_price FROM r WHERE rn = 1"""

SQL["top_districts_per_city"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT city, district, product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product IN {DIESELS} GROUP BY city, district, product
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY city
    ORDER BY mean_price DESC NULLS LAST, district ASC NULLS LAST, product ASC) AS rn FROM m
)
SELECT city, CAST(rn AS INTEGER) AS rank, district, product, mean_price FROM r WHERE rn <= 3"""

SQL["brand_price_ranking"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT product, brand, count(*) AS quotes, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL GROUP BY product, brand
)
SELECT product, brand, quotes, mean_price,
  CAST(rank() OVER (PARTITION BY product ORDER BY mean_price DESC) AS INTEGER) AS rank
FROM m"""

SQL["state_ranking_by_product"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT product, state, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL GROUP BY product, state
)
SELECT product, state, mean_price,
  CAST(rank() OVER (PARTITION BY product ORDER BY mean_price DESC) AS INTEGER) AS rank
FROM m"""

SQL["yearly_product_stats"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT CAST(year(collected_date) AS INTEGER) AS year, product, count(*) AS quotes,
       avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price, quantile_disc(price, 0.5) AS median_price,
       stddev_samp(price) AS stddev_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY ALL"""

SQL["monthly_state_product_mean"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, product, CAST(date_trunc('month', collected_date) AS DATE) AS month,
       count(*) AS quotes, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price
FROM priced
WHERE product IN {MAIN_FUELS} AND price IS NOT NULL AND collected_date IS NOT NULL
GROUP BY ALL"""

SQL["product_yearly_change"] = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT product, CAST(year(collected_date) AS INTEGER) AS year, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL AND collected_date IS NOT NULL GROUP BY ALL
)
SELECT a.product, a.year, a.mean_price, b.mean_price AS prev_mean, a.mean_price - b.mean_price AS change
FROM m a LEFT JOIN m b ON b.product = a.product AND b.year = a.year - 1"""

SQL["unparseable_price_audit"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT source_file, count(*) AS rows, count_if(price_raw IS NULL) AS missing,
  count_if(price_raw IS NOT NULL AND price IS NULL) AS bad_currency,
  count_if(price_raw IS NOT NULL AND plain_price IS NULL) AS bad_plain
FROM priced GROUP BY source_file"""

SQL["arrival_manifest"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT source_file, count(*) AS rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  min(collected_date) AS min_collected, max(collected_date) AS max_collected,
  count_if(collected_date IS NULL) AS bad_dates
FROM priced GROUP BY source_file"""

SQL["repeated_quote_rows"] = """
SELECT source_file, station_tax_id, product, collected_on, price_raw, count(*) AS copies
FROM fuel_quotes
GROUP BY region, state, city, station, station_tax_id, street, street_no, complement, district,
  zip_code, product, collected_on, price_raw, brand, purchase_raw, unit, source_file, landed_at
HAVING count(*) >= 2"""

SQL["state_family_mean_quotes"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT 'diesel_sp' AS key, count(*) AS n, printf('%.2f', sum(plain_price) / count(*)) AS mean_text
FROM priced
WHERE upper(trim(state, {WHITESPACE})) = 'SP' AND upper(product) LIKE '%DIESEL%'
  AND plain_price IS NOT NULL
HAVING count(*) > 0"""

SQL["csv_positional_scan"] = f"""
WITH {SPLIT_LINES.strip()}
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields,
  {", ".join(f"fields[{i + 1}] AS c{i}" for i in range(16))}
FROM split"""

SQL["drop_header_rows"] = f"""
WITH {SPLIT_LINES.strip()}
SELECT file_name, line_no, line FROM split WHERE coalesce(fields[2] = 'Estado - Sigla', false) = false"""

SQL["drop_short_rows"] = f"""
WITH {SPLIT_LINES.strip()}
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields, line FROM split WHERE len(fields) >= 13"""

SQL["csv_dir_scan"] = f"""
WITH {DATA_LINES.strip()}
SELECT file_name, line_no, {NAMED_FIELDS} FROM data"""

SQL["incremental_ingest"] = SQL["csv_dir_scan"]

SQL["bulk_load"] = f"""
WITH {DATA_LINES.strip()},
files AS (
  SELECT file_name,
    coalesce(bool_or(line_no = 1 AND ltrim(line, chr(65279)) = '{PRICE_HEADER}'), false) AS header_ok
  FROM price_lines GROUP BY file_name
),
counts AS (SELECT file_name, count(*) AS data_rows FROM data GROUP BY file_name)
SELECT f.file_name, coalesce(c.data_rows, 0) AS data_rows, f.header_ok
FROM files f LEFT JOIN counts c ON c.file_name = f.file_name"""

SQL["file_quality_report"] = f"""
WITH {SPLIT_LINES.strip()}
SELECT file_name, count(*) AS lines,
  coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
  coalesce(bool_or(line_no = 1 AND ltrim(line, chr(65279)) = '{PRICE_HEADER}'), false) AS header_ok,
  count_if(line_no <> 1 AND coalesce(fields[2] = 'Estado - Sigla', false)) AS repeated_headers,
  count_if(regexp_matches(line, '^\\s*$')) AS blank_lines,
  count_if(NOT regexp_matches(line, '^\\s*$') AND len(fields) < 13) AS short_lines,
  count_if(len(fields) > 16) AS long_lines
FROM split GROUP BY file_name"""

SQL["sp_diesel_partials"] = f"""
WITH {SP_DIESEL_PARTIAL_ROWS.strip()}
SELECT file_name, line_no, key, total, n FROM partials"""

SQL["state_family_mean"] = f"""
WITH {SP_DIESEL_PARTIAL_ROWS.strip()}
SELECT key, printf('%.2f', sum(total) / sum(n)) AS mean_text FROM partials GROUP BY key"""

SQL["streaming_state_family_mean"] = f"""
WITH {SP_DIESEL_PARTIAL_ROWS.strip()}
SELECT key, sum(n) AS n, printf('%.2f', sum(total) / sum(n)) AS mean_text FROM partials GROUP BY key"""

SQL["state_family_means_all"] = rf"""
WITH {SPLIT_LINES.strip()},
mapped AS (
  SELECT upper(trim(fields[2], {WHITESPACE})) AS st, upper(fields[11]) AS prod,
    replace(trim(fields[13], {WHITESPACE}), ',', '.') AS p
  FROM split
  WHERE len(fields) >= 13 AND coalesce(fields[2] = 'Estado - Sigla', false) = false
),
fam AS (
  SELECT st, TRY_CAST(p AS DOUBLE) AS price,
    CASE WHEN prod LIKE '%DIESEL%' THEN 'DIESEL' WHEN prod LIKE '%GASOLINA%' THEN 'GASOLINA'
         WHEN prod LIKE '%ETANOL%' THEN 'ETANOL' WHEN prod LIKE '%GNV%' THEN 'GNV' END AS family
  FROM mapped WHERE regexp_matches(p, '{NUMBER}')
)
SELECT lower(family) || '_' || lower(st) AS key, count(*) AS n, printf('%.2f', sum(price) / count(*)) AS mean_text
FROM fam WHERE family IS NOT NULL AND st <> '' GROUP BY ALL"""

SQL["partials_scan"] = f"""
WITH {PARTIAL_RECORDS.strip()}
SELECT task_id, key, total, n FROM records"""

SQL["merge_partial_means"] = MERGED_PARTIAL_MEANS

SQL["partial_means_tsv"] = f"""
SELECT key || chr(9) || mean_text AS line FROM ({MERGED_PARTIAL_MEANS}) m"""

SQL["new_files"] = f"""
WITH {LISTING_WITH_PREVIOUS.strip()}
SELECT dir, snapshot, path FROM fresh"""

SQL["streaming_new_files"] = SQL["new_files"]

SQL["latest_new_file"] = f"""
WITH {LISTING_WITH_PREVIOUS.strip()},
r AS (
  SELECT *, row_number() OVER (PARTITION BY dir, snapshot ORDER BY modified DESC NULLS LAST, path DESC) AS rn
  FROM fresh
)
SELECT dir, snapshot, path, modified FROM r WHERE rn = 1"""

SQL["settled_files"] = """
WITH l AS (SELECT DISTINCT dir, snapshot, path, length FROM file_listings),
g AS (
  SELECT *, lag(length) OVER (PARTITION BY dir, path ORDER BY snapshot) AS before FROM l
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dir, path ORDER BY snapshot) AS rn
  FROM g WHERE before = length
)
SELECT dir, path, snapshot AS settled_snapshot, length FROM r WHERE rn = 1"""

SQL["batch_completeness"] = """
WITH l AS (SELECT DISTINCT dir, snapshot, path FROM file_listings),
latest AS (SELECT dir, max(snapshot) AS snapshot FROM l GROUP BY dir)
SELECT t.dir, t.snapshot, count_if(suffix(l.path, '.crdownload')) AS partial_files,
       count_if(suffix(l.path, '.crdownload')) = 0 AS complete
FROM latest t JOIN l ON l.dir = t.dir AND l.snapshot = t.snapshot
GROUP BY t.dir, t.snapshot"""

SQL["download_watch"] = f"""
WITH {LISTING_WITH_PREVIOUS.strip()},
newest AS (
  SELECT dir, snapshot, path, row_number() OVER (PARTITION BY dir, snapshot
    ORDER BY modified DESC NULLS LAST, path DESC) AS rn FROM fresh
),
counts AS (SELECT dir, snapshot, count(*) AS new_files FROM fresh GROUP BY ALL),
partials AS (
  SELECT dir, snapshot, count_if(suffix(path, '.crdownload')) AS partial_files FROM l GROUP BY ALL
)
SELECT s.dir, s.snapshot, coalesce(c.new_files, 0) AS new_files, n.path AS latest_new,
       p.partial_files, p.partial_files = 0 AS complete
FROM s
JOIN partials p ON p.dir = s.dir AND p.snapshot = s.snapshot
LEFT JOIN counts c ON c.dir = s.dir AND c.snapshot = s.snapshot
LEFT JOIN newest n ON n.dir = s.dir AND n.snapshot = s.snapshot AND n.rn = 1
WHERE s.prev IS NOT NULL"""

SQL["download_outcomes"] = """
WITH d AS (SELECT DISTINCT * FROM download_log),
fin AS (
  SELECT page_id, title, path, row_number() OVER (PARTITION BY page_id, title
    ORDER BY finished_at DESC, path DESC) AS rn
  FROM d WHERE finished_at IS NOT NULL
),
g AS (
  SELECT page_id, title, count(DISTINCT attempt) AS attempts,
         bool_or(finished_at IS NOT NULL) AS succeeded
  FROM d GROUP BY page_id, title
)
SELECT g.page_id, g.title, g.attempts, g.succeeded, f.path AS final_path,
       (NOT g.succeeded AND g.attempts >= 3) AS gave_up
FROM g LEFT JOIN fin f ON f.page_id = g.page_id AND f.title IS NOT DISTINCT FROM g.title AND f.rn = 1"""

SQL["streaming_product_stats"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT product, count(*) AS quotes, count(price) AS priced, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price,
       stddev_samp(price) AS stddev_price
FROM priced WHERE product IN {MAIN_FUELS} GROUP BY product"""

SQL["brand_unbranded_gap"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, product,
  count_if(brand <> 'BRANCA') AS branded_quotes, avg(TRY_CAST(price AS DECIMAL(28,10))) FILTER (WHERE brand <> 'BRANCA') AS branded_mean,
  count_if(brand = 'BRANCA') AS unbranded_quotes, avg(TRY_CAST(price AS DECIMAL(28,10))) FILTER (WHERE brand = 'BRANCA') AS unbranded_mean,
  avg(TRY_CAST(price AS DECIMAL(28,10))) FILTER (WHERE brand <> 'BRANCA') - avg(TRY_CAST(price AS DECIMAL(28,10))) FILTER (WHERE brand = 'BRANCA') AS gap
FROM priced
WHERE product IN {MAIN_FUELS} AND price IS NOT NULL AND brand IS NOT NULL
GROUP BY state, product"""

SQL["price_outlier_quotes"] = f"""
WITH {PRICED_QUOTES.strip()},
r AS (SELECT * FROM priced WHERE product IN {MAIN_FUELS} AND price IS NOT NULL),
m AS (SELECT state, product, quantile_disc(price, 0.5) AS median_price FROM r GROUP BY state, product),
d AS (
  SELECT r.*, m.median_price, abs(r.price - m.median_price) AS deviation
  FROM r JOIN m ON r.state IS NOT DISTINCT FROM m.state AND r.product = m.product
),
a AS (SELECT state, product, quantile_disc(deviation, 0.5) AS mad FROM d GROUP BY state, product),
s AS (
  SELECT d.*, a.mad, d.deviation / greatest(a.mad, 0.01) AS score
  FROM d JOIN a ON d.state IS NOT DISTINCT FROM a.state AND d.product = a.product
)
SELECT source_file, station_tax_id, state, city, product, collected_on, price_raw, price,
       median_price, mad, score
FROM s WHERE score > 5"""

SQL["station_price_changes"] = f"""
WITH {PRICED_QUOTES.strip()},
daily AS (
  SELECT station_tax_id, product, collected_date AS collected, avg(TRY_CAST(price AS DECIMAL(28,10))) AS price FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL AND collected_date IS NOT NULL
    AND station_tax_id IS NOT NULL
  GROUP BY ALL
),
p AS (
  SELECT *, lag(collected) OVER w AS prev_collected, lag(price) OVER w AS prev_price
  FROM daily WINDOW w AS (PARTITION BY station_tax_id, product ORDER BY collected)
)
SELECT station_tax_id, product, collected, price, prev_collected, prev_price,
       price - prev_price AS change, CAST(datediff('day', prev_collected, collected) AS INTEGER) AS days
FROM p WHERE prev_price IS NOT NULL AND price <> prev_price"""

ROWS = "source_file, station_tax_id, state, city, product, price_raw"

SQL["filter_in_list"] = f"""
SELECT {ROWS} FROM fuel_quotes WHERE product IN {MAIN_FUELS}"""

SQL["filter_equals_and"] = f"""
SELECT {ROWS} FROM fuel_quotes WHERE state = 'SP' AND product IN {STATION_FUELS}"""

SQL["filter_not_null"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT {ROWS}, price FROM priced WHERE product IN {MAIN_FUELS} AND price IS NOT NULL"""

SQL["filter_normalized_equals"] = f"""
SELECT {ROWS} FROM fuel_quotes WHERE upper(trim(state, {WHITESPACE})) = 'SP'"""

SQL["filter_contains"] = f"""
SELECT {ROWS} FROM fuel_quotes WHERE upper(product) LIKE '%DIESEL%'"""

SQL["drop_unparseable"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT {ROWS}, plain_price AS price FROM priced WHERE plain_price IS NOT NULL"""

SQL["project_keyed_partial"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT source_file, station_tax_id, 'diesel_sp' AS key, plain_price AS total, CAST(1 AS BIGINT) AS n
FROM priced
WHERE upper(trim(state, {WHITESPACE})) = 'SP' AND upper(product) LIKE '%DIESEL%' AND plain_price IS NOT NULL"""

SQL["group_mean"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced WHERE product IN {MAIN_FUELS} GROUP BY product"""

SQL["group_mean_multi_key"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT state, product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced WHERE product IN {MAIN_FUELS}
GROUP BY state, product"""

SQL["group_stddev"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT product, stddev_samp(price) AS stddev_price FROM priced WHERE product IN {MAIN_FUELS}
GROUP BY product"""

SQL["group_max"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT brand, max(price) AS max_price FROM priced WHERE product IN {MAIN_FUELS} GROUP BY brand"""

SQL["sort_desc"] = f"""
WITH {PRICED_QUOTES.strip()}
SELECT brand, max(price) AS max_price FROM priced WHERE product IN {MAIN_FUELS}
GROUP BY brand ORDER BY max_price DESC NULLS LAST, brand ASC NULLS LAST"""

MEANS_BY_STATE_PRODUCT = f"""
WITH {PRICED_QUOTES.strip()},
m AS (
  SELECT state, product, avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price FROM priced WHERE product IN {MAIN_FUELS}
  GROUP BY state, product
)"""

SQL["top_k"] = f"""{MEANS_BY_STATE_PRODUCT}
SELECT * FROM m ORDER BY mean_price DESC NULLS LAST, state ASC NULLS LAST, product ASC NULLS LAST LIMIT 3"""

SQL["bottom_k"] = f"""{MEANS_BY_STATE_PRODUCT}
SELECT * FROM m WHERE mean_price IS NOT NULL
ORDER BY mean_price ASC, state ASC NULLS LAST, product ASC NULLS LAST LIMIT 3"""

SQL["report_preview"] = f"""{MEANS_BY_STATE_PRODUCT}
SELECT CAST(row_number() OVER (ORDER BY mean_price DESC NULLS LAST, state ASC NULLS LAST,
         product ASC NULLS LAST) AS INTEGER) AS line, state, product, mean_price
FROM m ORDER BY line LIMIT 20"""

STRIPPED_PRICES = r"""
SELECT source_file, station_tax_id, price_raw, regexp_replace(price_raw, 'R\$|\s', '', 'g') AS price_text
FROM fuel_quotes"""

SQL["strip_currency"] = STRIPPED_PRICES

SQL["decimal_comma"] = f"""
SELECT source_file, station_tax_id, price_raw, replace(price_text, ',', '.') AS price_text
FROM ({STRIPPED_PRICES}) s"""

SQL["cast_price"] = f"""
SELECT source_file, station_tax_id, price_raw, price_text,
  CASE WHEN regexp_matches(price_text, '{NUMBER}') THEN TRY_CAST(price_text AS DOUBLE) END AS price
FROM (SELECT source_file, station_tax_id, price_raw, replace(price_text, ',', '.') AS price_text
      FROM ({STRIPPED_PRICES}) s) c"""

SQL["tsv_sink"] = f"""
WITH {SP_DIESEL_PARTIAL_ROWS.strip()}
SELECT key, total, n FROM partials"""


SQL["weekly_state_price_index"] = f"""
WITH {PRICED_QUOTES.strip()},
weekly AS (
  SELECT state, CAST(date_trunc('week', collected_date) AS DATE) AS week, product,
         avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price, count(*) AS quotes
  FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL AND collected_date IS NOT NULL
  GROUP BY ALL
),
weights AS (
  SELECT state, product, sum(quotes) / sum(sum(quotes)) OVER (PARTITION BY state) AS weight
  FROM weekly GROUP BY state, product
),
basket AS (
  SELECT w.state, w.week, count(*) AS fuels, sum(g.weight * w.mean_price) AS basket_cost,
         sum(w.quotes) AS quotes
  FROM weekly w JOIN weights g ON g.state IS NOT DISTINCT FROM w.state AND g.product = w.product
  GROUP BY w.state, w.week
  HAVING count(*) = 4
)
SELECT state, week, quotes, basket_cost,
       100.0 * basket_cost / arg_min(basket_cost, week) OVER (PARTITION BY state) AS price_index
FROM basket"""

SQL["state_price_dispersion"] = f"""
WITH {PRICED_QUOTES.strip()},
r AS (
  SELECT state, product, CAST(date_trunc('month', collected_date) AS DATE) AS month, price,
         row_number() OVER w AS rk,
         count(*) OVER (PARTITION BY state, product, date_trunc('month', collected_date)) AS n
  FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL AND collected_date IS NOT NULL
  WINDOW w AS (PARTITION BY state, product, date_trunc('month', collected_date) ORDER BY price)
)
SELECT state, product, month, n AS priced,
       max(price) FILTER (WHERE rk = CAST(ceil(0.1 * n) AS BIGINT)) AS p10,
       max(price) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       max(price) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT))
         - max(price) FILTER (WHERE rk = CAST(ceil(0.1 * n) AS BIGINT)) AS spread
FROM r GROUP BY state, product, month, n"""

SQL["station_competition_index"] = f"""
WITH {PRICED_QUOTES.strip()},
weekly AS (
  SELECT state, city, product, CAST(date_trunc('week', collected_date) AS DATE) AS week, station_tax_id,
         avg(TRY_CAST(price AS DECIMAL(28,10))) AS mean_price
  FROM priced
  WHERE product IN {MAIN_FUELS} AND price IS NOT NULL AND collected_date IS NOT NULL
    AND station_tax_id IS NOT NULL
  GROUP BY ALL
),
marked AS (
  SELECT *, min(mean_price) OVER (PARTITION BY state, city, product, week) AS cheapest FROM weekly
)
SELECT state, city, product, week, count(*) AS stations, min(cheapest) AS cheapest_price,
       count_if(mean_price - cheapest <= 0.010000001) AS near_cheapest
FROM marked GROUP BY state, city, product, week"""


SQL["corrected_prices"] = f"""
WITH {PRICED_QUOTES.strip()},
stated AS (
  SELECT station_tax_id, upper(trim(product, {WHITESPACE})) AS product, collected_date AS day, price, source_file, landed_at
  FROM priced
  WHERE price IS NOT NULL AND collected_date IS NOT NULL AND station_tax_id IS NOT NULL
    AND trim(product, {WHITESPACE}) <> ''
),
ordered AS (
  SELECT *, row_number() OVER (k ORDER BY landed_at DESC, source_file DESC, price DESC) AS latest,
         first_value(price) OVER (k ORDER BY landed_at, source_file, price) AS first_price
  FROM stated WINDOW k AS (PARTITION BY station_tax_id, product, day)
),
versions AS (SELECT station_tax_id, product, day, count(DISTINCT price) AS versions FROM stated GROUP BY ALL)
SELECT station_tax_id, product, day, price, first_price, versions, source_file, landed_at
FROM ordered JOIN versions USING (station_tax_id, product, day) WHERE latest = 1"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return {name: sql.strip() for name, sql in SQL.items()}

"""DuckDB SQL versions of the fuel queries, computed directly from the raw lines."""


def _integer_sql(position: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '-?[0-9]+') THEN try_cast(f[{position}] AS INT) END"


def _number_sql(position: int, data_type: str = "DOUBLE") -> str:
    is_plain_decimal = rf"regexp_full_match(f[{position}], '-?[0-9]+(\.[0-9]+)?')"
    return (
        f"CASE WHEN {is_plain_decimal} THEN try_cast(f[{position}] AS {data_type}) END"
    )


DECIMAL_TYPE = "DECIMAL(27, 9)"

LINE_CTES = f"""
lines AS (
    SELECT *, CASE WHEN line_text = '' THEN [] ELSE list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')) END AS f
    FROM energy_lines),
accepted AS (SELECT file_name FROM lines WHERE line_no = 1 AND len(f) = 97 AND lower(f[97]) = 'year'),
typed AS (
    SELECT *, {_integer_sql(1)} AS plant_id, f[7] AS state, {_integer_sql(97)} AS year, {_number_sql(92, DECIMAL_TYPE)} AS total,
           {_number_sql(93, DECIMAL_TYPE)} AS electric, {_number_sql(96, DECIMAL_TYPE)} AS generated
    FROM lines),
silver AS (
    FROM typed
    WHERE line_no > 1 AND plant_id IS NOT NULL AND file_name IN (FROM accepted)
      AND regexp_matches(file_name, '^fuel_20(0[89]|1[0-9]|2[01])'))"""

# Compute the rounded ratio with integer arithmetic, because DuckDB divides decimals as doubles.
FUEL_SHARE = """
(sign(sum(electric)) * sign(sum(total))
 * ((2000 * abs(sum(electric) * 1e6::BIGINT)::HUGEINT + abs(sum(total) * 1e6::BIGINT)::HUGEINT)
    // nullif(2 * abs(sum(total) * 1e6::BIGINT)::HUGEINT, 0)))::DOUBLE / 1000"""

GOLD_CTE = f"""
gold AS (
    SELECT year, state, round(sum(generated), 1)::DOUBLE AS net_generation,
           {FUEL_SHARE} AS percent_electric_consumption
    FROM silver WHERE year IS NOT NULL AND state IS NOT NULL
    GROUP BY 1, 2 HAVING percent_electric_consumption BETWEEN 0.1 AND 0.9)"""

ENERGY_EXEMPLAR_SCHEMA = rf"""
WITH {LINE_CTES},
fields AS (
    SELECT line_no, plant_id, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS value FROM typed
    WHERE file_name = (SELECT min(file_name) FROM energy_lines WHERE starts_with(file_name, 'fuel_2011'))),
names AS (
    SELECT column_no, value AS raw_name, lower(replace(translate(value, ' .()', '__'), '&', 'and')) AS clean_name
    FROM fields WHERE line_no = 1),
kinds AS (
    SELECT column_no, CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'bigint'
                           WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double' END AS kind
    FROM fields WHERE line_no > 1 AND plant_id IS NOT NULL AND value != '.' GROUP BY 1)
SELECT column_no, raw_name, clean_name, count(clean_name) OVER (PARTITION BY clean_name) > 1 AS collides,
       coalesce(kind, 'string') AS inferred_type,
       NOT regexp_matches(
           coalesce(clean_name, ''),
           '^(operator_id$|reserved|netgen_|elec_mmbtu|tot_mmbtu|mmbtuper_unit_|elec_quantity_|quantity_)'
       ) AS in_silver
FROM names LEFT JOIN kinds USING (column_no)"""

ENERGY_BAD_LINES = rf"""
WITH {LINE_CTES}
SELECT file_name, line_no, len(f)::INT AS n_fields,
       CASE WHEN line_text = '' THEN 'empty'
            WHEN len(f) < 97 THEN 'short'
            WHEN len(f) > 97 THEN 'long'
            WHEN plant_id IS NULL THEN 'no_plant'
            WHEN year IS NULL THEN 'no_year'
            WHEN state IS NULL THEN 'no_state'
            WHEN len(list_filter(f[92:96], lambda v: NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?'))) > 0
                THEN 'bad_number' END AS reason,
       line_text
FROM typed WHERE line_no > 1 AND reason IS NOT NULL"""

ENERGY_BRONZE_LOAD = f"""
WITH {LINE_CTES},
judged AS (
    SELECT *, file_name IN (FROM accepted) AS is_accepted, line_no = 1 AND line_text != '' AS is_header FROM typed)
SELECT file_name, split_part(file_name, '.', 1) AS bronze_name, (max(len(f)) FILTER (is_header))::INT AS n_columns,
       max(f[-1]) FILTER (is_header) AS last_column, bool_or(is_accepted) AS accepted,
       count(*) FILTER (is_accepted AND line_no > 1 AND line_text != '') AS n_rows,
       count(plant_id) FILTER (is_accepted AND line_no > 1) AS n_plant_rows
FROM judged GROUP BY 1"""

ENERGY_SILVER_TABLE = f"""
WITH {LINE_CTES}
SELECT plant_id, f[2] AS combined_heat_and_power_plant, {_integer_sql(3)} AS nuclear_unit_id, f[4] AS plant_name,
       f[5] AS operator_name, state, f[8] AS census_region, f[9] AS grid_region, {_integer_sql(11)} AS naics_code,
       {_integer_sql(12)} AS eia_sector_number, f[13] AS sector_name, f[14] AS prime_mover, f[15] AS fuel_type_code,
       f[16] AS fuel_group_code, f[19] AS physical_unit_label, {_number_sql(92)} AS total_fuel_consumption_quantity,
       {_number_sql(93)} AS electric_fuel_consumption_quantity, {_number_sql(94)} AS total_fuel_consumption_mmbtu,
       {_number_sql(95)} AS elec_fuel_consumption_mmbtu, {_number_sql(96)} AS net_generation_megawatthours, year
FROM silver"""

ENERGY_ROWS_BY_YEAR = f"""
WITH {LINE_CTES}
SELECT year, count(*) AS n_rows, count(DISTINCT plant_id) AS n_plants,
       (CASE WHEN year IS NOT NULL THEN sum(count(*)) OVER (ORDER BY year NULLS LAST) END)::BIGINT AS rows_up_to,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM silver GROUP BY 1"""

ENERGY_MEDALLION = f"WITH {LINE_CTES}, {GOLD_CTE} SELECT * FROM gold"

ENERGY_RATIO_SELECTED_STATES = f"""
WITH {LINE_CTES}, {GOLD_CTE}
SELECT *, row_number() OVER (ORDER BY year, state) AS position FROM gold WHERE state[1] NOT IN ('M', 'N')"""

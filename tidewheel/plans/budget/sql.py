"""DuckDB SQL equivalents of the budget queries."""

# Round the mean using integer arithmetic, because DuckDB averages decimals as doubles.
AVERAGE_CTES = """
weeks AS (
    SELECT yr_per, bud_ind, dept_store_nbr, fin_eow_dt, sum(bud_sls_amt) AS amount
    FROM category_budget JOIN (SELECT DISTINCT fin_eow_dt, yr_per FROM fiscal_days) USING (fin_eow_dt)
    WHERE for_ver = 0 AND bud_ind IN ('BUD', 'FOR') GROUP BY ALL),
averages AS (
    SELECT yr_per, bud_ind, dept_store_nbr, count(amount) AS n_weeks,
           ((sign(sum(amount)) * ((2 * abs(sum(amount) * 100000000)::HUGEINT + n_weeks) // (2 * n_weeks)))
               ::DECIMAL(26, 0) * 0.00000001)::DECIMAL(26, 8) AS avg_amount
    FROM weeks GROUP BY 1, 2, 3)"""

_EXTRACT = """
WITH {tables},
run AS (
    SELECT CASE WHEN yr_per LIKE '%13' THEN (yr_per[1:4]::INT + 1) || '01' ELSE yr_per END
    FROM fiscal_days WHERE eod_dt = DATE '{run_date}'),
padded AS (
    SELECT dept_store_nbr, lpad((dept_store_nbr // 10000000)::TEXT, 3, '0') AS corp,
           lpad((dept_store_nbr // 1000 % 10000)::TEXT, 4, '0') AS store,
           lpad((dept_store_nbr % 1000)::TEXT, 3, '0') AS dept,
           lpad(floor(abs(avg_amount))::TEXT, 8, '0') AS bud_sls_amt, yr_per
    FROM averages WHERE bud_ind = '{indicator}' AND yr_per IN (FROM run))
SELECT row_number() OVER (ORDER BY corp NULLS FIRST, store, dept, dept_store_nbr) AS line_no,
       corp, store, dept, bud_sls_amt, yr_per, concat_ws(',', corp, store, dept, bud_sls_amt, yr_per) AS line_text
FROM padded"""

BUDGET_EXTRACT = _EXTRACT.format(
    tables=AVERAGE_CTES, run_date="2023-11-21", indicator="BUD"
)

FORECAST_EXTRACT_YEAR_END = _EXTRACT.format(
    tables=AVERAGE_CTES, run_date="2024-01-16", indicator="FOR"
)

BUDGET_WEEKLY_TOTALS = """
SELECT dept_store_nbr, fin_eow_dt, bud_ind, for_ver, yr_per, count(*) AS n_rows,
       sum(bud_sls_amt)::DECIMAL(22, 4) AS bud_sls_amt
FROM category_budget JOIN (SELECT fin_eow_dt, max(yr_per) AS yr_per FROM fiscal_days GROUP BY 1) USING (fin_eow_dt)
GROUP BY 1, 2, 3, 4, 5"""

BUDGET_EXPORT_VIOLATIONS = f"""
WITH {AVERAGE_CTES},
checked AS (
    SELECT yr_per, bud_ind, dept_store_nbr, unnest([
        CASE WHEN dept_store_nbr IS NULL THEN 'null_key' END,
        CASE WHEN dept_store_nbr NOT BETWEEN 0 AND 9999999999 THEN 'key_out_of_range' END,
        CASE WHEN avg_amount IS NULL THEN 'null_amount' END,
        CASE WHEN avg_amount < 0 THEN 'negative_amount' END,
        CASE WHEN abs(avg_amount) >= 100000000 THEN 'amount_overflow' END]) AS problem, avg_amount
    FROM averages)
SELECT * FROM checked WHERE problem IS NOT NULL"""

BUDGET_AGAINST_FORECAST = f"""
WITH {AVERAGE_CTES}
SELECT yr_per, dept_store_nbr,
       coalesce(max(n_weeks) FILTER (bud_ind = 'BUD'), 0) AS budget_weeks,
       coalesce(max(n_weeks) FILTER (bud_ind = 'FOR'), 0) AS forecast_weeks,
       max(avg_amount) FILTER (bud_ind = 'BUD') AS budget_avg,
       max(avg_amount) FILTER (bud_ind = 'FOR') AS forecast_avg,
       (forecast_avg - budget_avg)::DECIMAL(27, 8) AS difference
FROM averages GROUP BY 1, 2"""

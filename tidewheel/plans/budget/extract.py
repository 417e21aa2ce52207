"""The fixed-width extract of each department's average weekly plan for one fiscal period."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.numbers import split_packed_key, zero_pad
from tidewheel.operators.quality import require_empty
from tidewheel.operators.ranking import with_row_number
from tidewheel.plans.budget.averages import BUDGET, filter_active_plans, period_averages
from tidewheel.session import materialize, run_concurrently, scratch_scope
from tidewheel.sinks.files import write_csv_file, write_lines
from tidewheel.sinks.formats import overwrite_table

# Field widths, in digits, for each part of the packed department key and for the amount.
KEY_WIDTHS = {"corp": 3, "store": 4, "dept": 3}
AMOUNT_WIDTH = 8
EXTRACT_FIELDS = [*KEY_WIDTHS, "bud_sls_amt", "yr_per"]
LAST_PERIOD = "13"


def roll_period(period: Column) -> Column:
    """Return the period to extract: ``period`` itself, or next year's first if it is the last of the fiscal year."""
    next_year = (F.substring(period, 1, 4).try_cast("int") + 1).cast("string")
    return F.when(
        period.endswith(LAST_PERIOD), F.concat(next_year, F.lit("01"))
    ).otherwise(period)


def find_violations(averages: DataFrame) -> DataFrame:
    """Return period averages that the fixed-width format would silently corrupt, with one row per ``problem``."""
    key = F.col("dept_store_nbr")
    amount = F.col("avg_amount")
    checks = {
        "null_key": key.isNull(),
        "key_out_of_range": ~key.between(0, 10 ** sum(KEY_WIDTHS.values()) - 1),
        "null_amount": amount.isNull(),
        "negative_amount": amount < 0,
        "amount_overflow": F.abs(amount) >= 10**AMOUNT_WIDTH,
    }
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return averages.select(
        "yr_per", "bud_ind", key, F.explode(violations).alias("problem"), amount
    )


def build_extract(
    plans: DataFrame,
    calendar: DataFrame,
    run_date: date,
    indicator: str = BUDGET,
    strict: bool = False,
) -> DataFrame:
    """Build the numbered extract lines for ``run_date``. The result is empty if that date is not in the calendar.

    Amounts lose their sign and fractional part, and fields that are too long are truncated. With ``strict``, a
    null or overflowing key or amount raises an error instead.
    """
    period = (
        calendar.where(F.col("eod_dt") == run_date)
        .agg(F.max(roll_period(F.col("yr_per"))))
        .scalar()
    )
    days = calendar.where(F.col("yr_per") == period)
    # A period has only a few weeks. Collect them as literals so predicate pushdown can skip whole row groups.
    weeks = days.agg(F.collect_set("fin_eow_dt")).first()[0]
    averages = period_averages(
        filter_active_plans(plans, [indicator]).where(F.col("fin_eow_dt").isin(weeks)),
        days,
    )
    if strict:
        averages = materialize(averages, "period-averages")
        violations = find_violations(averages).where("problem != 'negative_amount'")
        require_empty(violations, "The fixed-width format would corrupt some rows")
    amount = zero_pad(F.floor(F.abs("avg_amount")), AMOUNT_WIDTH)
    formatted = averages.withColumns(
        {**split_packed_key(F.col("dept_store_nbr"), KEY_WIDTHS), "bud_sls_amt": amount}
    )
    numbered = with_row_number(formatted, "line_no", [*KEY_WIDTHS, "dept_store_nbr"])
    return numbered.select(
        "line_no", *EXTRACT_FIELDS, F.concat_ws(",", *EXTRACT_FIELDS).alias("line_text")
    )


def export_extract(
    plans: DataFrame,
    calendar: DataFrame,
    output_dir: str,
    run_date: date,
    indicator: str = BUDGET,
    formats: Sequence[str] = ("parquet",),
    strict: bool = False,
) -> DataFrame:
    """Overwrite the ``extract`` table and the sorted ``extract.csv`` and ``extract.txt`` files in ``output_dir``.

    The table is written in the first of ``formats``, with an ``extract_<format>`` copy for each remaining format.
    """
    primary_format, *extra_formats = formats
    with scratch_scope(plans.sparkSession):
        extract = build_extract(plans, calendar, run_date, indicator, strict)
        table = overwrite_table(
            extract, f"{output_dir}/extract", storage_format=primary_format
        )
    run_concurrently(
        plans.sparkSession,
        [
            lambda: write_csv_file(
                table, f"{output_dir}/extract.csv", ["line_no"], EXTRACT_FIELDS
            ),
            lambda: write_lines(
                table, f"{output_dir}/extract.txt", ["line_no"], F.col("line_text")
            ),
            *(
                partial(
                    overwrite_table,
                    table,
                    f"{output_dir}/extract_{fmt}",
                    storage_format=fmt,
                )
                for fmt in extra_formats
            ),
        ],
    )
    return table

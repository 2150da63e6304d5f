"""Report formatting: row numbers, total rows and unpivoted metrics.

These transformations are for tables aggregated to one row per fund, country, agency or sector.
Their size scales with the number of funds, not records, so they are sorted in a single partition.
Use `commonpot.operators.sequences` to order tables that grow with the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions import ColumnOrName
from commonpot.operators.scaling import checkpoint
from commonpot.settings import TOTAL


def with_row_number(
    report: DataFrame, *order_by: ColumnOrName, column: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number; `order_by` must not produce ties."""
    return report.withColumn(column, F.row_number().over(Window.orderBy(*order_by)))


def over_all_rows(agg_expr: Column) -> Column:
    """Evaluate an aggregate over a global window spanning the whole report."""
    return agg_expr.over(Window.partitionBy())


def append_total_row(
    report: DataFrame,
    label_col: str,
    measures: Sequence[str],
    extra_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Append a total row to a numbered report, even if the report is empty.

    The report is checkpointed first, so its source feeds are read only once.

    Args:
        report: A DataFrame with a `row_no` column.
        label_col: The column set to `TOTAL` in the total row.
        measures: The columns to sum.
        extra_exprs: An aggregate or a literal for each remaining column.
    """
    report = checkpoint(report)
    total_exprs = {
        "row_no": F.count("*") + 1,
        label_col: F.lit(TOTAL),
        **{measure: F.coalesce(F.sum(measure), F.lit(0)) for measure in measures},
        **(extra_exprs or {}),
    }
    cast_exprs = (
        total_exprs[field.name].cast(field.dataType).alias(field.name)
        for field in report.schema
    )
    return report.unionByName(report.agg(*cast_exprs)).orderBy("row_no")


def unpivot_metrics(
    df: DataFrame, prefix: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Unpivot one row of metrics into rows of `<prefix>_no`, `<prefix>_name` and `<prefix>_value`."""
    metric_structs = (
        F.struct(
            F.lit(position).alias(f"{prefix}_no"),
            F.lit(name).alias(f"{prefix}_name"),
            value.alias(f"{prefix}_value"),
        )
        for position, (name, value) in enumerate(metrics.items(), start=1)
    )
    return df.select(F.inline(F.array(*metric_structs)))

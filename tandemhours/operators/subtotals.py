"""Subtotals over two dimensions."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit


def group_with_subtotals(
    df: DataFrame, first_dim: str, second_dim: str, levels: tuple[str, str, str, str]
) -> GroupedData:
    """Group by four grouping sets: both dimensions, the first, the second and neither.

    ``rollup_level`` labels each grouping set with its name from ``levels``, in that order, and
    rolled-up dimensions are null. Unlike ``cube``, this returns a grand total even for empty input.
    It does so by adding a placeholder row of nulls, so aggregate over columns, not ``count(*)``.
    """
    grouping_sets = [
        (first_dim, second_dim),
        (first_dim, "NULL"),
        ("NULL", second_dim),
        ("NULL", "NULL"),
    ]
    stack_args = ", ".join(
        f"'{level}', {a}, {b}"
        for level, (a, b) in zip(levels, grouping_sets, strict=True)
    )
    measures = [name for name in df.columns if name not in (first_dim, second_dim)]
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    grand_total = single_row_df.select(lit(levels[-1]).alias("rollup_level"))
    return (
        df.selectExpr(
            f"stack(4, {stack_args}) AS (rollup_level, {first_dim}, {second_dim})",
            *measures,
        )
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("rollup_level", first_dim, second_dim)
    )

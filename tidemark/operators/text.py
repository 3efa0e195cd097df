"""String column transformations: tokenizing, template formatting and ordered aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    distinct_tokens,
    fill_placeholders,
    ordered_values,
    token_label,
)


def split_distinct(df: DataFrame, column: str, delimiter: str = ",") -> DataFrame:
    """Explode a delimited string column into one row per distinct token.

    The column is replaced by ``token_index``, ``token`` and ``alpha``.
    """
    other_columns = [name for name in df.columns if name != column]
    tokens = F.posexplode(distinct_tokens(column, delimiter)).alias(
        "token_index", "token"
    )
    return (
        df.select(*other_columns, tokens)
        .withColumn("token_index", F.col("token_index") + 1)
        .withColumn("alpha", token_label(F.col("token_index")))
    )


def format_template(
    df: DataFrame,
    template: str,
    parameter_columns: Sequence[str],
    output_column: str = "text",
) -> DataFrame:
    """Render each row's template with the values from its first non-null parameter column.

    An array column is used as is. A string column is split on commas and deduplicated, which
    shifts later values to earlier positions.
    """
    parameter_arrays = (
        (
            name
            if df.schema[name].dataType.typeName() == "array"
            else distinct_tokens(name)
        )
        for name in parameter_columns
    )
    return df.withColumn(
        output_column, fill_placeholders(template, F.coalesce(*parameter_arrays))
    )


def ordered_list(
    df: DataFrame,
    by: Sequence[Column | str],
    order_by: Sequence[str],
    separator: str = ", ",
    measures: Sequence[Column] = (),
    **list_columns: Column | str,
) -> DataFrame:
    """Return one row per group with ``measures`` and each of ``list_columns`` as an ordered string.

    Each string is a single value built by one task. For large groups, see ``build_ordered_parts``.
    """
    list_aggs = (
        F.array_join(ordered_values(column, *order_by), separator).alias(name)
        for name, column in list_columns.items()
    )
    return df.groupBy(*by).agg(*measures, *list_aggs)

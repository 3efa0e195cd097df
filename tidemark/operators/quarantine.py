"""Row-level validation rules and error records for the rows that fail them."""

import platform
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import Problem
from tidemark.functions.times import JSON_TIMESTAMP_OPTIONS, timestamp_literal, utc_now
from tidemark.operators.changes import OPERATIONS

# Maps each problem to the condition (a Column or SQL string) that a valid row must satisfy.
Rules = Mapping[Problem, Column | str]

CHANGE_RULES: Rules = {
    Problem.MISSING_KEY: "row_key IS NOT NULL",
    Problem.INVALID_VERSION: "version > 0",
    Problem.INVALID_OPERATION: f"operation IN {OPERATIONS}",
}

_ERROR_DESCRIPTIONS_SQL = ", ".join(
    "{}, '{}'".format(problem.number, problem.description.replace("'", r"\'"))
    for problem in Problem
)


def first_failed_rule(rules: Rules) -> Column:
    """Return the error number of the first rule that is false or null, or null if all pass."""
    error_numbers = (
        F.when(
            F.expr(condition) if isinstance(condition, str) else condition, None
        ).otherwise(problem.number)
        for problem, condition in rules.items()
    )
    return F.coalesce(*error_numbers)


def with_error_number(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``error_number`` of the first rule that each row fails."""
    return df.withColumn("error_number", first_failed_rule(rules))


def flag_rows(df: DataFrame, problem: Problem) -> DataFrame:
    """Flag every row with the ``error_number`` of ``problem``."""
    return df.withColumn("error_number", F.lit(problem.number))


def build_error_records(
    df: DataFrame, operator: str, logged_at: datetime | None = None
) -> DataFrame:
    """Build an error record per row with an ``error_number``, storing its other columns as JSON."""
    payload = F.struct(*(name for name in df.columns if name != "error_number"))
    return df.filter("error_number IS NOT NULL").select(
        "error_number",
        F.expr(f"map({_ERROR_DESCRIPTIONS_SQL})[error_number] AS description"),
        timestamp_literal(logged_at or utc_now()).alias("logged_at"),
        F.lit(operator).alias("procedure_name"),
        F.current_user().alias("user_name"),
        F.lit(platform.node()).alias("machine_name"),
        F.to_json(payload, JSON_TIMESTAMP_OPTIONS).alias("payload"),
    )


def quarantine_rows(
    df: DataFrame, rules: Rules, operator: str, logged_at: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass every rule and error records for the rest."""
    validated = with_error_number(df, rules)
    valid_rows = validated.filter("error_number IS NULL").drop("error_number")
    return valid_rows, build_error_records(validated, operator, logged_at)


def parse_rejected_rows(errors: DataFrame, ddl: str) -> DataFrame:
    """Parse error record payloads back into typed rows, keeping their ``error_number``."""
    row = F.from_json("payload", ddl, JSON_TIMESTAMP_OPTIONS)
    return errors.select(row.alias("row"), "error_number").select(
        "row.*", "error_number"
    )

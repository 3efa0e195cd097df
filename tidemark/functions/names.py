"""Normalise and quote server, database, schema, table and column names, matching source collation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCATION_JOIN_KEYS = ["server_key", "database_key"]
TABLE_NAME_JOIN_KEYS = ["schema_key", "table_key"]


def fold(name: Column | str) -> Column:
    """Normalise a name so that comparisons ignore case and trailing spaces, but not accents."""
    return F.upper(F.rtrim(name))


def quote_identifier(name: Column | str) -> Column:
    """Quote a name with square brackets, escaping closing brackets by doubling them."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def identifier(name: str) -> str:
    """Quote a column name with backticks so Spark reads it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def with_location_keys(df: DataFrame) -> DataFrame:
    """Add the ``LOCATION_JOIN_KEYS`` columns by normalising ``server_name`` and ``database_name``."""
    return df.withColumns(
        {"server_key": fold("server_name"), "database_key": fold("database_name")}
    )


def with_table_name_keys(df: DataFrame) -> DataFrame:
    """Add the ``TABLE_NAME_JOIN_KEYS`` columns by normalising ``schema_name`` and ``name``."""
    return df.withColumns(
        {"schema_key": fold("schema_name"), "table_key": fold("name")}
    )

"""Column expressions for cleaning codes and normalizing text for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    when,
)

# The prefix letter of each code column. Order entry sometimes duplicates it.
CODE_PREFIXES = {"product_code": "P", "region_code": "R"}


def collapse_prefix(code: Column, prefix: str) -> Column:
    """Collapse a repeated ``prefix`` letter: RRR0001 becomes R0001, while rr0001 is unchanged."""
    # Few codes need cleaning, and the prefix check is much cheaper than the regex.
    collapsed = regexp_replace(code, f"^{prefix}+", prefix)
    return when(code.startswith(prefix * 2), collapsed).otherwise(code)


def clean_code(column: str) -> Column:
    """Return the cleaned ``product_code`` or ``region_code`` of the sales table."""
    return collapse_prefix(col(column), CODE_PREFIXES[column])


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name_col, lit(" "), last_name_col)


def concat_true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    joined = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(joined, lit(""))

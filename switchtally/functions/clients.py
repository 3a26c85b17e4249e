"""Derive a client's type, name and phones from its ``person`` and ``company`` records.

These are SQL expressions because the session view is stored in the catalog as SQL text.
The person record takes precedence for type and phones, and the company record for the name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_empty(*exprs: str) -> str:
    """Build SQL that returns the first non-null, non-empty string, or null if there is none."""
    return "coalesce(" + ", ".join(f"nullif({expr}, '')" for expr in exprs) + ")"


def parse_json_array(expr: str) -> str:
    """Build SQL that strictly parses a JSON array into unquoted strings; invalid input gives an empty array.

    Spark stops parsing after the first JSON value, so it would accept trailing characters. A sentinel
    appended to the input is only reached if the input is exactly one value. The sentinel is the input's
    SHA-256 hash, so the input cannot forge it.
    """
    parsed = f"""from_json(
        concat('[', {expr}, ',["', sha2({expr}, 256), '"]]'),
        'array<array<string>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    elements = f"""transform(
        array({parsed}),
        pair -> if(size(pair) = 2 AND get(pair, 1) = array(sha2({expr}, 256)), get(pair, 0), NULL))[0]"""
    return (
        f"""transform(coalesce({elements}, array()), element -> btrim(element, '"'))"""
    )


CLIENT_TYPE = """CASE WHEN person.name != '' THEN 'Physical'
                      WHEN company.name != '' THEN 'Company' END"""
CLIENT_NAME = first_non_empty("company.name", "person.name")
CLIENT_PHONES = parse_json_array(first_non_empty("person.phones", "company.phones"))


def type_label() -> Column:
    """Return ``client_type`` as a chart label, replacing null with 'Unknown'."""
    return F.coalesce("client_type", F.lit("Unknown"))


def is_line_active() -> Column:
    """Check whether a line's ``status`` is ON, ignoring case and surrounding spaces."""
    return F.upper(F.trim("status")) == "ON"

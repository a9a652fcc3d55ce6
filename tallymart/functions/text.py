"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, trim, upper


def standard_text(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def folded_key(key: Column | str) -> Column:
    """Uppercase a key and trim trailing spaces, to match a case-insensitive database collation."""
    return upper(rtrim(key))


def is_return(status: Column | str) -> Column:
    """Check whether the normalized status is ``RETURNED``. A null status returns null."""
    return standard_text(status) == "RETURNED"

"""The four activity classes and their encodings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names in the order of their codes, 0 to 3.
ACTIVITIES = ("SITTING", "WALKING", "WALKING_UP", "WALKING_DOWN")

# Naive Bayes models index the classes alphabetically, which swaps the last two.
ALPHABETICAL_ACTIVITIES = tuple(sorted(ACTIVITIES))


def activity_code(column: str) -> Column:
    """Parse the activity code from ``column``, which holds a class name or a code such as ``1`` or ``1.0``.

    Return null for any other value.
    """
    code_sql = (
        rf"IF({column} RLIKE r'^[0-3](\.[0-9]+)?\z', int(left({column}, 1)), NULL)"
    )
    return F.coalesce(_ordinal_encode(column, ACTIVITIES), F.expr(code_sql))


def activity_name(code: Column | str) -> Column:
    """Return the class name for a code, or null if the code is not 0 to 3."""
    return F.get(F.array(*map(F.lit, ACTIVITIES)), code)


def metric_value(name: str) -> Column:
    """Return the dashboard metric value, 1 to 4, of the class named in column ``name``."""
    return _ordinal_encode(name, ACTIVITIES, first=1)


def alphabetical_index(name: str) -> Column:
    """Return the naive Bayes index, 0 to 3, of the class named in column ``name``."""
    return _ordinal_encode(name, ALPHABETICAL_ACTIVITIES)


def _ordinal_encode(column: str, labels: tuple[str, ...], first: int = 0) -> Column:
    cases = " ".join(
        f"WHEN '{label}' THEN {index}" for index, label in enumerate(labels, first)
    )
    return F.expr(f"CASE {column} {cases} END")

"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, shiftright


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted, null-free array, or null if empty. Even sizes average the middle two values."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection, but it
    cannot push a filter through the generator that produces the filtered column.
    """
    return explode(array(expr))

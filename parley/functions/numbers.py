"""Reading commission figures written in free form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.functions.text import col_

# A figure in a commission text: a maximal run of ASCII digits, optionally one
# decimal point or comma and more digits. A dash is never read as a minus sign.
FIGURE_PATTERN = r"[0-9]+(?:[.,][0-9]+)?"

_EXACT = "decimal(36,16)"


def _figure(text: Column) -> Column:
    return F.regexp_replace(text, ",", ".")


def figures_mean(text) -> Column:
    """Percent value of a commission text.

    One figure gives itself; two give their arithmetic mean, computed in
    decimal so that 1.1 and 2.2 give 1.65 exactly before conversion to double.
    No figure or more than two give NULL.
    """
    text = col_(text)
    found = F.regexp_extract_all(text, F.lit(FIGURE_PATTERN), 0)
    n = F.size(found)
    a = _figure(F.element_at(found, 1))
    b = _figure(F.element_at(found, 2))
    a_exact = a.try_cast(_EXACT)
    b_exact = b.try_cast(_EXACT)
    exact_mean = ((a_exact + b_exact) / F.lit(2)).cast("double")
    float_mean = (a.try_cast("double") + b.try_cast("double")) / F.lit(2.0)
    return (
        F.when(n == 1, a.try_cast("double"))
        .when((n == 2) & a_exact.isNotNull() & b_exact.isNotNull(), exact_mean)
        .when(n == 2, float_mean)
    )


def named_values(text) -> Column:
    """Every value a text may state: each of its figures, and the mean of each
    two successive ones, read as in ``figures_mean``."""
    found = F.regexp_extract_all(col_(text), F.lit(FIGURE_PATTERN), 0)
    one = F.transform(found, lambda f: _figure(f).try_cast("double"))
    two = F.zip_with(found, F.slice(found, 2, 1_000_000_000), lambda a, b: figures_mean(F.concat(a, F.lit(" "), b)))
    return F.array_distinct(F.filter(F.concat(one, two), lambda v: v.isNotNull()))

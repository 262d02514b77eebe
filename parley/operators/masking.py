"""Hiding card, contract and account numbers before a text leaves the bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits with at most one space, no-break space or hyphen between two of them.
_CHAIN = r"[0-9]+(?:[ \x{A0}-][0-9]+)*"
_RUN = r"[0-9]+[ \x{A0}-]?"
CARD_DIGITS = (13, 19)
LONG_NUMBER = 8


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: from the right every second digit is
    doubled and its own digits are added; the sum is a multiple of ten."""
    value = lambda i: F.substring(digits, F.char_length(digits) - i + 1, F.lit(1)).cast("int")
    doubled = lambda i: F.when(value(i) > 4, 2 * value(i) - 9).otherwise(2 * value(i))
    share = lambda i: F.when(i % 2 == 0, doubled(i)).otherwise(value(i))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda total, i: total + share(i)) % 10 == 0


def _stars(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]", "*")


def _mask_chain(chain: Column) -> Column:
    """A chain of digits with its card numbers and long numbers hidden, and how
    many there were. A card number starts and ends with whole runs of digits:
    from the left, the longest that starts at a run is taken."""
    runs = F.regexp_extract_all(chain, F.lit(_RUN), 0)
    part = lambda i, j: F.array_join(F.slice(runs, i, j - i + 1), "")
    digits = lambda i, j: F.regexp_replace(part(i, j), "[^0-9]", "")

    def is_card(i: Column, j: Column) -> Column:
        return F.char_length(digits(i, j)).between(*CARD_DIGITS) & passes_luhn(digits(i, j))

    def add(state: Column, i: Column) -> Column:
        ends = F.filter(F.sequence(i, F.least(i + CARD_DIGITS[1] - 1, F.size(runs))), lambda j: is_card(i, j))
        end = F.try_element_at(ends, F.lit(-1))
        long = F.char_length(digits(i, i)) >= LONG_NUMBER
        step = lambda text, after, cards, numbers: F.struct(
            F.concat(state["text"], text).alias("text"), after.alias("next"),
            (state["cards"] + cards).alias("cards"), (state["numbers"] + numbers).alias("numbers"))
        return (
            F.when(i < state["next"], state)
            .when(end.isNotNull(), step(_stars(part(i, end)), end + 1, 1, 0))
            .when(long, step(_stars(part(i, i)), i + 1, 0, 1))
            .otherwise(step(part(i, i), i + 1, 0, 0))
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"), F.lit(0).alias("cards"), F.lit(0).alias("numbers"))
    hidden = F.aggregate(F.sequence(F.lit(1), F.size(runs)), start, add)
    whole = F.struct(chain.alias("text"), F.lit(1).alias("next"), F.lit(0).alias("cards"), F.lit(0).alias("numbers"))
    return F.when(F.char_length(chain) < LONG_NUMBER, whole).otherwise(hidden)


def mask_numbers(texts: DataFrame, column: str = "full_dialog_text") -> DataFrame:
    """Replace the digits of card numbers and long numbers in ``column`` by ``*``
    and add ``n_cards`` and ``n_numbers``. Shorter numbers, such as prices, and
    everything between digits stay; masking again changes nothing.

    A card number has 13 to 19 digits, passes the checksum and has no digit
    directly beside it; any other 8 or more digits in a row are a long number.
    """
    text = F.col(column)
    masked = F.transform(F.regexp_extract_all(text, F.lit(_CHAIN), 0), _mask_chain)
    rows = texts.withColumns({"_masked": masked, "_between": F.split(text, _CHAIN, -1)})
    total = lambda field: F.aggregate("_masked", F.lit(0), lambda n, m: n + m[field])
    pairs = F.zip_with("_between", F.col("_masked.text"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return rows.withColumns({
        column: F.array_join(pairs, ""), "n_cards": total("cards"), "n_numbers": total("numbers")
    }).drop("_masked", "_between")

"""The rating rule: which stored star texts count as a rating, and their value."""

from pyspark.sql import Column, functions as F

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
# \A and \z anchor the whole text; Java's $ would also match before a final newline.
RATING_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Characters stripped from both ends of a star text before it is judged.
RATING_PADDING = " \t\r"


def valid_rating(stars: Column) -> Column:
    """The rating value of a star text, or null when the text is not a valid rating.

    Leading and trailing spaces, tabs and carriage returns are ignored. Words,
    ``NaN``, infinities, ``4,0`` and numbers too large for a double are not valid.
    Values outside 1 to 5 are kept as they are.
    """
    text = F.trim(stars, F.lit(RATING_PADDING))
    value = F.when(text.rlike(RATING_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)

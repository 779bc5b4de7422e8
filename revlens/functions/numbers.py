"""Text form of averages in the written outputs."""

from pyspark.sql import Column, functions as F

# Nine significant digits always identify a single-precision value.
MAX_FLOAT_DIGITS = 9
# Plain notation is used for magnitudes in [10^-3, 10^7); exponent form outside.
PLAIN_MIN_EXPONENT = -3
PLAIN_MAX_EXPONENT = 6

_SCIENTIFIC = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"


def _let(value: Column, body) -> Column:
    """Evaluates ``body`` with ``value`` bound once, keeping the expression tree small."""
    return F.get(F.transform(F.array(value), body), 0)


def _layout(p: Column) -> Column:
    digits, lead, tail, exponent = p["digits"], p["lead"], p["tail"], p["exponent"]
    int_len = exponent + 1
    int_part = F.when(F.length(digits) >= int_len, digits.substr(F.lit(1), int_len)).otherwise(F.rpad(digits, int_len, "0"))
    frac_part = F.when(F.length(digits) > int_len, digits.substr(int_len + 1, F.length(digits))).otherwise(F.lit("0"))
    plain_big = F.concat(int_part, F.lit("."), frac_part)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    scientific = F.concat(lead, F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail), F.lit("E"), exponent.cast("string"))
    body = (
        F.when(digits == "0", F.lit("0.0"))
        .when(exponent.between(0, PLAIN_MAX_EXPONENT), plain_big)
        .when(exponent.between(PLAIN_MIN_EXPONENT, -1), plain_small)
        .otherwise(scientific)
    )
    return F.concat(p["sign"], body)


def _parts(s: Column) -> Column:
    tail = F.regexp_replace(F.regexp_extract(s, _SCIENTIFIC, 3), "0+$", "")
    lead = F.regexp_extract(s, _SCIENTIFIC, 2)
    return F.struct(
        F.regexp_extract(s, _SCIENTIFIC, 1).alias("sign"),
        lead.alias("lead"),
        tail.alias("tail"),
        F.concat(lead, tail).alias("digits"),
        F.regexp_extract(s, _SCIENTIFIC, 4).cast("int").alias("exponent"),
    )


def _tie_to_even(t: Column, single: Column) -> Column:
    """The half-up text ``t.up``, or its truncated neighbour when the value is exactly halfway.

    Of two equally close shortest texts the one ending in an even digit is
    kept, as every shortest-representation algorithm does.
    """
    long_text = t["long"]
    sign = F.regexp_extract(long_text, _SCIENTIFIC, 1)
    digits = F.concat(F.regexp_extract(long_text, _SCIENTIFIC, 2), F.regexp_extract(long_text, _SCIENTIFIC, 3))
    exponent = F.regexp_extract(long_text, _SCIENTIFIC, 4)
    p = t["p"]
    kept = digits.substr(F.lit(1), p)
    rest = digits.substr(p + 1, F.length(digits))
    truncated = F.concat(
        sign, kept.substr(F.lit(1), F.lit(1)), F.when(p > 1, F.concat(F.lit("."), kept.substr(F.lit(2), p))).otherwise(F.lit("")),
        F.lit("e"), exponent,
    )
    even_last = kept.substr(p, F.lit(1)).cast("int") % 2 == 0
    tie = rest.rlike("^50*$")
    use_truncated = tie & even_last & (truncated.try_cast("float") == single)
    return F.when(use_truncated, truncated).otherwise(t["up"])


def float_text(value: Column) -> Column:
    """Shortest decimal text that reads back to the value rounded to single precision.

    The layout is the familiar one of Java's ``Float.toString``: at least one
    digit after the point (``5.0``, ``4.3333335``), and exponent form such as
    ``1.0E7`` or ``1.0E-4`` for magnitudes from 10^7 or below 10^-3. The digits
    are found by trying 1 to 9 significant digits and keeping the first text
    that converts back to the same single-precision value; when the value is
    exactly halfway between two such texts, the one ending in an even digit.
    """

    def shortest(single: Column) -> Column:
        wide = single.cast("double")
        # One entry per length p: the half-up text, and the digits of a long text to detect a tie.
        tries = F.array(
            *[
                F.struct(
                    F.lit(p).alias("p"),
                    F.format_string(f"%.{p - 1}e", wide).alias("up"),
                    F.format_string(f"%.{p + 16}e", wide).alias("long"),
                )
                for p in range(1, MAX_FLOAT_DIGITS + 1)
            ]
        )
        first = F.get(F.filter(tries, lambda t: t["up"].try_cast("float") == single), 0)
        chosen = _let(first, lambda t: _tie_to_even(t, single))
        text = _let(_let(chosen, _parts), _layout)
        return (
            F.when(F.isnan(single), F.lit("NaN"))
            .when(single == float("inf"), F.lit("Infinity"))
            .when(single == float("-inf"), F.lit("-Infinity"))
            .otherwise(text)
        )

    return _let(value.cast("float"), shortest)

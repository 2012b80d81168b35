"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as blank when deciding whether a link was given: the
# ASCII controls U+0009..U+000D and U+001C..U+001F, NEXT LINE (U+0085) and every
# Unicode separator (category Z). This is the set Python's str.strip removes.
BLANK_CLASS = r"\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}"

_PRESENT_PATTERN = f"[^{BLANK_CLASS}]"
_EDGE_BLANKS_PATTERN = f"^[{BLANK_CLASS}]+|[{BLANK_CLASS}]+$"


def percent(done: Column | str, total: Column | str) -> Column:
    """done / total * 100 rounded to one decimal, half to even on the exact double.

    Spark's ``round`` and ``bround`` round the shortest decimal text of a double,
    which differs from rounding its exact binary value (1/16 must give 6.2 and
    1/2000 must give 0.1). The exact product 10x is split as y + e with
    y = fl(8x + 2x) and e its exact error (8x and 2x are exact), so the tie test
    sees the true value. A zero total gives 0.0 and never divides.
    """
    done = F.col(done) if isinstance(done, str) else done
    total = F.col(total) if isinstance(total, str) else total
    x = done.cast("double") / F.when(total > 0, total.cast("double")) * F.lit(100.0)
    eight = x * F.lit(8.0)
    two = x * F.lit(2.0)
    y = eight + two
    err = two - (y - eight)
    k = F.floor(y).cast("double")
    frac = y - k
    up = (frac > 0.5) | (
        (frac == 0.5) & ((err > 0) | ((err == 0) & (F.pmod(k, F.lit(2.0)) == 1.0)))
    )
    rounded = (k + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(10.0)
    return F.coalesce(rounded, F.lit(0.0))


def link_present(link: Column | str) -> Column:
    """True when the link is non-null and holds a non-blank character."""
    link = F.col(link) if isinstance(link, str) else link
    return F.coalesce(link.rlike(_PRESENT_PATTERN), F.lit(False))


def strip_blanks(text: Column | str) -> Column:
    """Remove leading and trailing blank characters (the same class as link_present)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, _EDGE_BLANKS_PATTERN, "")


def whole_json(text: Column | str, data_type: str, end: str) -> Column:
    """The JSON value that makes up ``text``, read as ``data_type``; null if it is invalid or more text follows.

    A parser stops after the first value. So the text is read as the first of two
    array elements: anything behind its value breaks the array or moves the second,
    which is ``end`` (JSON of the same type) with the text's hash in place of ``?``.
    Of a repeated key in an object that ``data_type`` names by fields, the last value counts.
    """
    text = F.col(text) if isinstance(text, str) else text
    before, after = end.split("?")
    last = F.concat(F.lit(before), F.hex(F.xxhash64(text)), F.lit(after))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), last, F.lit("]")), f"array<{data_type}>", strict)
    return F.when((F.size(both) == 2) & (F.to_json(F.get(both, F.lit(1))) == last), F.get(both, F.lit(0)))


def elapsed_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds between two times without a zone, rounded down, whatever the session's zone."""
    later, earlier = (F.col(c) if isinstance(c, str) else c for c in (later, earlier))
    span = later - earlier
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = [F.extract(F.lit(unit), span).cast("decimal(28,6)") * size for unit, size in parts.items()]
    return F.floor(seconds[0] + seconds[1] + seconds[2] + seconds[3]).cast("bigint")


def clamp_percent(value: Column | str) -> Column:
    """Null or NaN becomes 0, then the value is limited to 0..100."""
    value = F.col(value) if isinstance(value, str) else value
    clean = F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), clean))


def percent_label(value: Column | str) -> Column:
    """Text such as '18.2%' for an already rounded percent."""
    return F.format_string("%.1f%%", clamp_percent(value))


def count_label(done: Column | str, total: Column | str) -> Column:
    """Text such as '2/11'."""
    done = F.col(done) if isinstance(done, str) else done
    total = F.col(total) if isinstance(total, str) else total
    return F.concat_ws("/", done.cast("string"), total.cast("string"))

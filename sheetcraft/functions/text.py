"""Text expressions that follow Unicode rules rather than ASCII ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four ASCII separator controls that Python's
# str.isspace also treats as space.
WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, U+3000, ...)."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def collapse_spaces(c: Column) -> Column:
    """Replace each run of Unicode white space with one ASCII space."""
    return F.regexp_replace(c, f"{WHITESPACE}+", " ")


def blank_to_null(c: Column) -> Column:
    """Strip a cell and treat what is left empty as missing."""
    return F.nullif(strip(c), F.lit(""))


def title_case(c: Column) -> Column:
    """Upper-case each cased letter that follows a non-cased character.

    Spark's ``initcap`` only capitalises after white space; here a letter
    after a digit, dot, apostrophe or at sign is capitalised too, and every
    other cased letter is lowered (``o'neil`` gives ``O'Neil``).
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{LC}+|\P{LC}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{LC}"),
                         F.concat(F.upper(F.substring(r, 1, 1)),
                                  F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def capitalize(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def split_piece(c: Column, delimiter: str, index: int) -> Column:
    """Zero-based piece of a literal split; negative counts from the end.

    Out-of-range pieces are NULL.  A one-character delimiter is literal; a
    longer one is a regular expression.
    """
    import re
    pattern = re.escape(delimiter) if len(delimiter) == 1 else delimiter
    parts = F.split(c, pattern, -1)
    if index >= 0:
        return F.try_element_at(parts, F.lit(index + 1))
    return F.try_element_at(parts, F.lit(index))

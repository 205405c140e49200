"""Text clean-up expressions shared by the cleaning, validation and keying rules.

Two notions of trimming are in use and must not be mixed:

* the batch pipeline trims every character up to U+0020 (``pipeline_trim``);
* validation and keying trim Unicode white space, as Python's ``str.strip``
  does (``unicode_trim``).

Spark's own ``trim`` removes spaces only, so neither is a plain ``F.trim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that Python's str.strip() removes, as inclusive ranges: the ASCII
# controls \t to \r and \x1c to \x1f, space, NEL, no-break space and the
# Unicode space separators and line/paragraph separators.
UNICODE_SPACE_RANGES = [
    (0x09, 0x0D),
    (0x1C, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]

UNICODE_SPACE_CHARS = "".join(chr(c) for lo, hi in UNICODE_SPACE_RANGES for c in range(lo, hi + 1))
ASCII_SPACE_CHARS = "".join(c for c in UNICODE_SPACE_CHARS if c.isascii())

# The same set as a regular-expression class that Java and RE2 both accept.
UNICODE_SPACE_CLASS = "[" + "".join(
    f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}" for lo, hi in UNICODE_SPACE_RANGES
) + "]"

# Characters from U+0000 to U+0020, the set that the pipeline's trim removes.
CONTROL_OR_SPACE_CHARS = "".join(chr(c) for c in range(0x00, 0x21))
CONTROL_OR_SPACE_CLASS = r"[\x00-\x20]"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unicode_trim(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    Trimming takes longer the more characters there are to look for, so text
    with one byte per character is searched for the ASCII ones only.
    """
    text = _col(col)
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.btrim(text, F.when(ascii_only, F.lit(ASCII_SPACE_CHARS)).otherwise(F.lit(UNICODE_SPACE_CHARS)))


def pipeline_trim(col: Column | str) -> Column:
    """Remove characters up to U+0020 at both ends; null stays null."""
    return F.btrim(_col(col), F.lit(CONTROL_OR_SPACE_CHARS))


def is_blank(trimmed: Column) -> Column:
    """True when an already trimmed value is null or empty (never null itself)."""
    return trimmed.isNull() | (trimmed == F.lit(""))


def empty_as_blank(col: Column) -> Column:
    """Null written as the empty string, as the keyed table stores it."""
    return F.coalesce(col, F.lit(""))

"""Text normalisation expressions.

Spark's ``trim`` removes only the space character and Java's ``\\s`` is
ASCII-only, so white space is spelled out as an explicit class.  All helpers
return plain ``Column`` expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: tab, line feed, vertical
# tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, next line, no-break space, ogham space mark,
# U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as one string, for the character-set trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# White-space runs that collapsing changes: any run holding a character other
# than the plain space, or two or more characters.  A lone space already is
# its collapsed form and is left alone, which keeps the replace cheap.
_NON_SPACE_WS = WHITESPACE_CLASS[:-1] + "&&[^ ]]"
COLLAPSIBLE_WS = rf"{_NON_SPACE_WS}{WHITESPACE_CLASS}*| {WHITESPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL.

    A character-set trim (no regular expression), and only of texts that
    don't begin and end with a visible ASCII character; most do.
    """
    text = _col(c).cast("string")
    visible = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(visible, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def collapse(text: Column) -> Column:
    """Turn every run of white space into one space.

    Text of visible ASCII characters and single spaces has nothing to collapse,
    and is far cheaper to recognise than to search for all white space.
    """
    plain = ~text.contains("  ") & ~text.rlike("[^ -~]")
    return F.when(plain, text).otherwise(F.regexp_replace(text, COLLAPSIBLE_WS, " "))


def squish(c: Column | str) -> Column:
    """Strip, collapse inner white-space runs to one space, '' becomes NULL."""
    collapsed = collapse(strip(c))
    return F.when(collapsed != F.lit(""), collapsed)


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL for NULL input.

    ``$`` in Java regex also matches before a final line break, so the
    pattern is anchored with ``\\A`` and ``\\z``.
    """
    return _col(c).rlike(rf"\A(?:{pattern})\z")


def digits_only(c: Column | str) -> Column:
    """Remove every character that is not an ASCII digit."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or white space only (NULL is not blank)."""
    return _col(c).rlike(rf"\A{WHITESPACE_CLASS}*\z")

"""Text cleaning expressions.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation next to the rest of a projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space removed at the ends of text fields: ASCII controls
# tab..carriage return, file/group/record/unit separators, space, next line,
# no-break space, ogham space mark, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Windows-1252 characters in the 0x80-0x9F byte range, in byte order, and the
# bytes they stand for.  Text mis-decoded as Windows-1252 holds these
# characters where the UTF-8 continuation bytes 0x80-0x9F were.
CP1252_SPECIALS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
CP1252_SPECIAL_BYTES = (
    0x80, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x8B, 0x8C, 0x8E,
    0x91, 0x92, 0x93, 0x94, 0x95, 0x96, 0x97, 0x98, 0x99, 0x9A, 0x9B, 0x9C, 0x9E, 0x9F,
)

# Layers of mis-decoding undone at most.
MAX_REPAIR_ROUNDS = 3

_LATIN1_OF_SPECIALS = "".join(chr(b) for b in CP1252_SPECIAL_BYTES)


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, newlines...) at both ends."""
    return F.trim(c, F.lit(UNICODE_WHITESPACE))


def null_sentinel(c: Column) -> Column:
    """Trimmed text, or NULL when it is blank or the word FALSE in any case."""
    s = strip_ws(c)
    return F.when((s != F.lit("")) & (F.upper(s) != F.lit("FALSE")), s)


def list_literal_text(c: Column, sep: str = "; ") -> Column:
    """Rewrite a Python-style list literal as ``sep``-joined elements.

    ``['a', 'b']`` and ``('a', 'b')`` give ``a; b``; ``[1, 2]`` gives ``1; 2``;
    ``[]`` and NULL give the empty string; a quoted scalar ``'a'`` gives ``a``;
    any other text is returned trimmed.
    """
    s = strip_ws(c)
    bracketed = s.rlike(r"^(\[.*\]|\(.*\))$")
    quoted = s.rlike(r"""^('[^']*'|"[^"]*")$""")
    inner = F.substring(s, F.lit(2), F.length(s) - F.lit(2))
    tokens = F.regexp_extract_all(inner, F.lit(r"""'[^']*'|"[^"]*"|[^,\s]+"""), F.lit(0))
    unquoted = F.transform(tokens, _unquote)
    return (
        F.when(c.isNull(), F.lit(""))
        .when(bracketed, F.array_join(unquoted, sep))
        .when(quoted, _unquote(s))
        .otherwise(s)
    )


def _unquote(t: Column) -> Column:
    is_quoted = t.rlike(r"""^('.*'|".*")$""")
    return F.when(is_quoted, F.substring(t, F.lit(2), F.length(t) - F.lit(2))).otherwise(t)


def postal_code(c: Column) -> Column:
    """Normalise a typed postal code.

    Values holding ``-`` (ZIP+4) stay as trimmed text.  Values that read as a
    plain decimal number become their integer part, left-padded with zeros to
    five digits and never shortened.  Other text stays trimmed; NULL stays NULL.
    """
    s = strip_ws(c)
    numeric = s.rlike(r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    int_part = F.regexp_extract(s, r"^\+?([0-9]*)", 1)
    digits = F.ltrim(int_part, F.lit("0"))
    digits = F.when(digits == F.lit(""), F.lit("0")).otherwise(digits)
    padded = F.when(F.length(digits) >= 5, digits).otherwise(F.lpad(digits, 5, "0"))
    return F.when(s.contains("-"), s).when(numeric, padded).otherwise(s)


def _repair_once(c: Column) -> Column:
    """Undo one layer of UTF-8 text mis-decoded as Windows-1252.

    The text is written back to Windows-1252 bytes; when every character has
    such a byte and the bytes form valid UTF-8 different from the input, the
    UTF-8 decoding replaces the text.
    """
    latin1 = F.translate(c, CP1252_SPECIALS, _LATIN1_OF_SPECIALS)
    encodable = ~c.rlike(r"[\x{80}-\x{9f}]") & ~latin1.rlike(r"[^\x{00}-\x{ff}]")
    raw = F.encode(F.regexp_replace(latin1, r"[^\x{00}-\x{ff}]", "?"), "ISO-8859-1").cast("string")
    return F.when(encodable & F.is_valid_utf8(raw) & (raw != c), raw).otherwise(c)


def repair_mojibake(c: Column, rounds: int = MAX_REPAIR_ROUNDS) -> Column:
    """Repair text mis-decoded as Windows-1252 up to ``rounds`` times.

    ASCII text, correctly decoded accented text and NULL stay unchanged; ASCII text is not even tried.
    """
    repaired = F.aggregate(F.array_repeat(F.lit(0), rounds), c, lambda acc, _: _repair_once(acc))
    return F.when(c.rlike(r"[^\x{00}-\x{7f}]"), repaired).otherwise(c)


def repair_mojibake_name(name: str, rounds: int = MAX_REPAIR_ROUNDS) -> str:
    """The same repair for a column header (driver-side metadata, not data)."""
    for _ in range(rounds):
        try:
            fixed = name.encode("cp1252").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            return name
        if fixed == name:
            return name
        name = fixed
    return name


def shorten(c: Column, width: int, ellipsis: str = "...") -> Column:
    """Text of at most ``width`` characters, else its first ``width`` plus ``ellipsis``."""
    return F.when(F.length(c) <= width, c).otherwise(F.concat(F.substring(c, 1, width), F.lit(ellipsis)))

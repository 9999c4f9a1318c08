"""Text columns: the post text, Unicode stripping and word tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character plus the information separators
# U+001C..U+001F: the characters a Python-style strip() removes.
STRIP_CHARS = (
    "\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A letter, digit or underscore of any script, as a Java regex class.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode and U+001C..U+001F)."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def post_text(title="title", selftext="selftext") -> Column:
    """Title and body joined by one space, NULL read as '', outer white space removed."""
    joined = F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                      F.coalesce(_col(selftext), F.lit("")))
    return strip_ws(joined)

"""String expressions: Unicode-aware stripping, tokens, file-name parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.isspace`` defines it: ASCII controls \t..\r,
# the separators \x1c..\x1f, the space, and the Unicode spaces.  ``trim``
# only removes ASCII spaces.  The class is valid in Java and RE2 syntax.
WHITE_SPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_EDGE_SPACE = "^" + WHITE_SPACE + "+|" + WHITE_SPACE + r"+\z"
_INNER_SPACE = WHITE_SPACE + "+"


# The same characters as a plain set, for ``btrim`` (no regular expression).
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                     "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                     "\u2028\u2029\u202f\u205f\u3000")


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip``."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def collapse_spaces(col: Column) -> Column:
    """Lower-case, strip and collapse runs of white space to one space."""
    return F.regexp_replace(strip(F.lower(col)), _INNER_SPACE, " ")


def normalize_term(col: Column) -> Column:
    """Dictionary normal form: lower-cased and stripped."""
    return strip(F.lower(col))


def tokens(col: Column) -> Column:
    """Lower-cased value split on single spaces (not stripped)."""
    return F.split(F.lower(col), " ", -1)


def file_dataset(file_name: Column) -> Column:
    """Dataset id of an extract file: the text before the first dot."""
    return F.substring_index(file_name, ".", 1)


def file_column(file_name: Column) -> Column:
    """Column name of an extract file: between the first dot and ``.txt.gz``."""
    return F.regexp_extract(file_name, r"^[^.]*\.(.*)\.txt\.gz$", 1)

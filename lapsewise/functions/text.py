"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space, ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` only
    removes the ASCII space).

    Text that begins and ends with a visible ASCII character, as nearly all
    does, is taken over without a search.
    """
    visible = [F.substring(c, at, 1).between("!", "~") for at in (1, -1)]
    return F.when(visible[0] & visible[1], c).otherwise(F.regexp_replace(c, STRIP_PATTERN, ""))

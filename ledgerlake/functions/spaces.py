"""White space: trimming and blank tests that know about Unicode spaces.

Spark's ``trim`` removes only the ASCII space.  Source systems also send tabs,
line breaks and no-break spaces, so text is trimmed of every character below;
``btrim`` with an explicit set stays a plain string operation, with no regular
expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII tab to carriage return, the file/group/record/unit
# separators, space, next line, no-break space, ogham space mark, en quad to
# hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(text: Column | str) -> Column:
    """``text`` without leading and trailing white space; NULL stays NULL."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """True when ``text`` is NULL or nothing but white space."""
    text = _col(text)
    return text.isNull() | (F.length(strip_white(text)) == 0)

"""Match keys for names.

Names arrive in many spellings.  Three keys decide when two spellings are
the same name:

* text key     - trailing spaces removed, lower-cased.  Used for dimension
  members, grouping and ordering by name.
* trimmed key  - spaces removed at both ends, lower-cased.  Used by the XML
  denylist pass and the first withheld-name pass.
* squashed key - lower-cased with every space, tab and non-breaking space
  removed.  Used by the inline blocked-name pass.

Spark's ``trim`` and ``rtrim`` remove only U+0020, which is the rule here:
tabs and non-breaking spaces at the ends are part of the name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the squashed key drops: space, tab and no-break space.
SQUASHED_CHARS = " \t\u00a0"


def label(c) -> Column:
    """The display spelling of a name: trailing spaces removed."""
    return F.rtrim(_col(c))


def text_key(c) -> Column:
    return F.lower(F.rtrim(_col(c)))


def trimmed_key(c) -> Column:
    return F.lower(F.trim(_col(c)))


def squashed_key(c) -> Column:
    return F.translate(F.lower(_col(c)), SQUASHED_CHARS, "")


def post_code_key(c) -> Column:
    """Post code upper-cased with every space removed; NULL when empty."""
    k = F.upper(F.regexp_replace(_col(c), " ", ""))
    return F.when(F.length(k) > 0, k)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c

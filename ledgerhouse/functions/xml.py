"""Denylist XML text: repair and validation.

Denylists arrive as XML text written by hand: bare ampersands, typographic
dashes, curly quotes used as attribute delimiters and apostrophes break a
strict parser.  ``repair_xml`` fixes those in one JVM-side expression.
``read_denylist`` then tells which documents are still unusable and takes the
entries from the others; it wraps the standard library's expat parser (a conforming XML 1.0
parser) in a vectorised pandas UDF, because Spark's XML reader accepts some
documents that are not well-formed (trailing content after the root) and
element and attribute names in any case.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerhouse.functions.keys import _col

# An '&' that does not start an entity or character reference.
_BARE_AMPERSAND = r"&(?!(?:[A-Za-z_:][-A-Za-z0-9._:]*|#[0-9]+|#x[0-9A-Fa-f]+);)"
# En dash, em dash, left and right double quotation marks, and their replacements.
_TYPOGRAPHIC = "\u2013\u2014\u201c\u201d"
_PLAIN = '--""'

ROOT_ELEMENT = "Suppliers"
ENTRY_ELEMENT = "Supplier"

ENTRY_ATTRIBUTES = ["SupplierName", "Entity", "ExpenseArea"]

# What reading a document gives: why it is unusable (NULL if it is not), and
# the values of each entry's attributes, in the order above.
DOCUMENT_TYPE = "reason string, entries array<array<string>>"


def repair_xml(c) -> Column:
    """Escape bare '&', straighten dashes and double quotes, escape apostrophes."""
    s = F.regexp_replace(_col(c), _BARE_AMPERSAND, "&amp;")
    s = F.translate(s, _TYPOGRAPHIC, _PLAIN)
    return F.replace(s, F.lit("'"), F.lit("&apos;"))


def _reader(root_name: str, entry_name: str, attributes):
    """A pandas UDF that reads documents.

    Built inside a function so that the worker receives it by value and
    needs nothing but the standard library.
    """

    def read(texts):
        import pandas as pd
        from xml.parsers import expat

        def document(text):
            if text is None:
                return "null", None
            parser = expat.ParserCreate(encoding="UTF-8")
            around, roots, entries = [], [], []

            def start(name, attrs):
                if not around:
                    roots.append(name)
                elif len(around) == 1 and name == entry_name:
                    entries.append([attrs.get(a) for a in attributes])
                around.append(name)

            parser.StartElementHandler = start
            parser.EndElementHandler = lambda name: around.pop()
            try:
                parser.Parse(str(text).encode("utf-8"), True)
            except expat.ExpatError:
                return "malformed", None
            return (None, entries) if roots[0] == root_name else ("wrong_root", None)

        return pd.DataFrame([document(t) for t in texts], columns=["reason", "entries"], dtype=object)

    return pandas_udf(read, DOCUMENT_TYPE)


def read_denylist(c) -> Column:
    """A repaired document as (reason, entries).

    ``reason`` is 'null', 'malformed' or 'wrong_root' for an unusable
    document, else NULL.  Entries are the root's ``Supplier`` children;
    element and attribute names count exactly as written.
    """
    return _reader(ROOT_ELEMENT, ENTRY_ELEMENT, ENTRY_ATTRIBUTES)(_col(c))

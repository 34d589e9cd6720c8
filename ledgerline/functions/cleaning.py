"""Column expressions that clean raw extract text.

Everything here returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation.  Only accents are folded in Python, batch
by batch: Spark has no Unicode decomposition, and a table of all letters inside
the expression makes every plan and task that holds it slow.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.  Extracts carry tabs, no-break and narrow no-break
# spaces, which Spark's default trim() (ASCII space only) would keep.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a regular-expression class, so runs can be matched
# without the slower Unicode-property mode.
_WS_CLASS = "[\\t-\\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WS_RUN = _WS_CLASS + "+"
# Characters that may be whitespace other than a space: none lies in these ranges.
_PERHAPS_ODD_WS = "[^ -~\u00a1-\u167f]"

# A plain signed decimal, once thousands separators are removed and the
# decimal comma is turned into a point.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null.

    Trimming by a character set needs no regular expression, but it looks every
    character up.  A named column is cheap to read again, so its cells that begin
    and end with a visible ASCII character are recognised first and left as they are."""
    trimmed = F.trim(_c(col), F.lit(UNICODE_WHITESPACE))
    if not isinstance(col, str):
        return trimmed
    cell, last = F.col(col), F.substring(col, -1, 1)
    visible = (cell >= "!") & (cell < "\u007f") & (last >= "!") & (last < "\u007f")
    return F.when(visible, cell).otherwise(trimmed)


def collapse_ws(col: Column | str) -> Column:
    """Trim and turn every inner run of Unicode whitespace into one space.
    Text without doubled or non-space whitespace is returned as trimmed."""
    return single_spaces(strip_ws(col))


def single_spaces(text: Column | str) -> Column:
    """:func:`collapse_ws` for text that is trimmed already."""
    c = _c(text)
    return F.when(c.contains("  ") | c.rlike(_PERHAPS_ODD_WS), F.regexp_replace(c, _WS_RUN, " ")).otherwise(c)


def clean_text(col: Column | str) -> Column:
    """Null becomes the empty string; outer whitespace is trimmed; case kept."""
    return F.coalesce(strip_ws(col), F.lit(""))


def nullif_empty(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c != "", c)


def parse_french_number(col: Column | str) -> Column:
    """Type a French-formatted amount.

    Spaces and U+00A0 are thousands separators and are deleted, the comma is
    the decimal mark.  Anything that is not then a plain signed decimal is
    null, so ``1.234,56``, ``12d``, ``nan`` and currency suffixes give null.
    """
    return plain_number(number_text(col))


def number_text(col: Column | str) -> Column:
    """A number cell without its separators.  :func:`plain_number` reads it more
    than once, so large tables compute it in its own projection first."""
    # one pass: the comma becomes a point, spaces and U+00A0 are deleted
    return F.translate(strip_ws(col), ", \u00a0", ".")


def plain_number(text: Column | str) -> Column:
    """The number that a :func:`number_text` spells, null if it is none."""
    c = _c(text)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))


def parse_order_date(col: Column | str, day_first: bool = True) -> Column:
    """Type a mixed date column: ISO date, ISO date-time (time dropped), then
    ``dd/MM/yyyy`` (or ``MM/dd/yyyy`` with ``day_first=False``).  Impossible
    days and free text give null."""
    return plain_date(strip_ws(col), day_first)


def plain_date(trimmed: Column | str, day_first: bool = True) -> Column:
    """:func:`parse_order_date` for text that is trimmed already."""
    text = _c(trimmed)
    fallback = "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
    # Each format is only tried on text that has its separator: a failed attempt
    # costs far more than a successful one.
    return (
        F.when(text.contains("/"), F.try_to_date(text, fallback))
        .when(text.contains(":"), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(text.contains("-"), F.try_to_date(text, "yyyy-MM-dd"))
    )


def type_code(order_ref: Column | str) -> Column:
    """Sale or purchase type: the upper-cased text before the first ``/`` of a
    cleaned order reference; null when the reference is empty."""
    ref = _c(order_ref)
    return F.when(ref != "", F.upper(strip_ws(F.substring_index(ref, "/", 1))))


def order_number(order_ref: Column | str) -> Column:
    """Trimmed text after the first ``/``; null when absent or empty."""
    ref = _c(order_ref)
    right = ref.substr(F.length(F.substring_index(ref, "/", 1)) + 2, F.lit(1 << 30))
    return F.nullif(strip_ws(right), F.lit(""))


LEGAL_FORMS = ("SARL", "EURL", "SNC")


def party_text(party: Column | str) -> Column:
    """A party cell with whitespace runs collapsed; null becomes ``""``."""
    return F.coalesce(collapse_ws(party), F.lit(""))


def legal_form_and_name(party_text_col: Column | str, legal_forms: tuple[str, ...] = LEGAL_FORMS) -> tuple[Column, Column]:
    """Split ``SARL Nord`` into (``SARL``, ``Nord``).

    Takes a column already prepared by :func:`party_text` (computed once in
    its own projection, as it is read several times here).  The first word,
    upper-cased, is a legal form only when it is a known one; otherwise the
    form is ``UNKNOWN`` and the name is the whole text.  An empty name
    becomes ``UNKNOWN``.
    """
    text = _c(party_text_col)
    first = F.upper(F.substring_index(text, " ", 1))
    is_form = (text != "") & first.isin(*legal_forms)
    rest = strip_ws(text.substr(F.length(first) + 1, F.lit(1 << 30)))
    form = F.when(is_form, first).otherwise(F.lit("UNKNOWN"))
    name = F.when(is_form, rest).otherwise(text)
    name = F.when(name == "", F.lit("UNKNOWN")).otherwise(name)
    return form, name


def region_of_address(address: Column | str) -> Column:
    """The wilaya: text after the last comma, whitespace collapsed;
    ``UNKNOWN`` when blank."""
    return region_name(region_text(address))


def region_text(address: Column | str) -> Column:
    """The trimmed text after the last comma; null becomes ``""``."""
    return strip_ws(F.substring_index(F.coalesce(_c(address), F.lit("")), ",", -1))


def region_name(text: Column | str) -> Column:
    """The wilaya that a :func:`region_text` names."""
    c = _c(text)
    return F.when(c == "", F.lit("UNKNOWN")).otherwise(single_spaces(c))


def product_prefix(code: Column | str) -> Column:
    """Upper-cased text before the first ``.`` of a cleaned product code; null
    when the code is empty."""
    text = _c(code)
    return F.when(text != "", F.upper(strip_ws(F.substring_index(text, ".", 1))))


def _ascii_parts(texts: pa.Array) -> pa.Array:
    """Each distinct text of a batch is decomposed once: columns repeat theirs."""
    known = texts.dictionary_encode()
    parts = [unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii") for text in known.dictionary.to_pylist()]
    return pa.array(parts, pa.string()).take(known.indices)


def fold_accents(col: Column | str) -> Column:
    """Decompose, keep the ASCII part: ``Béjaïa`` → ``Bejaia``; null stays null."""
    return F.arrow_udf(_ascii_parts, "string")(_c(col))


def region_match_key(col: Column | str) -> Column:
    """Key that matches region spellings regardless of accents, case and
    extra spaces."""
    return collapse_ws(F.lower(fold_accents(col)))


def header_key(name: str) -> str:
    """Header matching key: accents removed, lower case, alphanumerics only."""
    text = unicodedata.normalize("NFKD", str(name)).encode("ascii", "ignore").decode("ascii")
    return "".join(ch for ch in text.lower() if ch.isalnum())


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Column expressions for label text, periods and categories.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Text tests are literal and case-sensitive; a NULL input gives NULL unless a
function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = "!!"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_all(c: Column | str, *fragments: str) -> Column:
    """True when the text holds every fragment (NULL text gives NULL)."""
    c = _col(c)
    cond = None
    for frag in fragments:
        term = c.contains(frag)
        cond = term if cond is None else (cond & term)
    return cond


def has_label(c: Column | str, *fragments: str) -> Column:
    """Label test that a NULL label fails (so it can be negated safely)."""
    return F.coalesce(contains_all(c, *fragments), F.lit(False))


def lacks_label(c: Column | str, fragment: str) -> Column:
    """Label holds a value and does not contain the fragment."""
    c = _col(c)
    return c.isNotNull() & ~c.contains(fragment)


def starts_with_any(c: Column | str, prefixes: Sequence[str]) -> Column:
    """Literal prefix test, anchored at the start, for any of the prefixes."""
    c = _col(c)
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | c.startswith(prefix)
    return cond


def replace_first(c: Column | str, target: str, replacement: str) -> Column:
    """Replace the first occurrence of a literal text; later ones stay."""
    c = _col(c)
    pos = F.instr(c, target)
    return F.when(pos > 0, F.overlay(c, F.lit(replacement), pos, F.lit(len(target)))).otherwise(c)


def remove_first(c: Column | str, target: str) -> Column:
    """Remove the first occurrence of a literal text."""
    return replace_first(c, target, "")


def segment(c: Column | str, n: int, sep: str = LABEL_SEPARATOR) -> Column:
    """The n-th piece (1-based) of the text split on a separator; NULL past the end."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    return F.try_element_at(F.split(_col(c), pattern), F.lit(n))


def label_pieces(c: Column | str, sep: str = LABEL_SEPARATOR) -> Column:
    """All pieces of the text split on a separator, empty pieces kept."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    return F.split(_col(c), pattern, -1)


def period_label(vintage: Column | str) -> Column:
    """Five-year period of a release year, e.g. 2019 gives '2015-2019'."""
    v = _col(vintage).cast("int")
    return F.concat((v - 4).cast("string"), F.lit("-"), v.cast("string"))


def to_number(c: Column | str, kind: str = "int") -> Column:
    """Text to number; NULL when the text is not a number."""
    return _col(c).try_cast(kind)


def if_else(test: Column, yes: Column, no: Column) -> Column:
    """Per-row choice where a NULL test gives NULL rather than the else branch."""
    return F.when(test, yes).when(~test, no)


def in_set(c: Column | str, values: Sequence[str]) -> Column:
    """Membership that is never NULL."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def to_category(c: Column | str, levels: Sequence[str]) -> Column:
    """Keep the text when it is one of the levels, else NULL."""
    c = _col(c)
    return F.when(c.isin(list(levels)), c)


def category_rank(c: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of the text in the level list; NULL when absent."""
    arr = F.array(*[F.lit(v) for v in levels])
    return F.nullif(F.array_position(arr, _col(c)), F.lit(0))

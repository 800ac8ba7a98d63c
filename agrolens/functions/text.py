"""Text normalisation expressions (stay inside the JVM; no Python UDFs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a label: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A piece is split off after every non-letter, so ``cox's bazar`` becomes ``Cox'S Bazar`` and
    ``3rd-street`` becomes ``3Rd-Street``; this differs from ``initcap``, which splits on spaces only.
    """
    pieces = F.split(_col(c), r"(?<=\P{L})")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(capped, "")


def canonical_label(c, labels) -> Column:
    """Strip, then map a case-insensitive match of ``labels`` to its canonical spelling, else title-case."""
    stripped = strip_ws(c)
    lookup = F.create_map(*[x for label in labels for x in (F.lit(label.lower()), F.lit(label))])
    return F.coalesce(lookup[F.lower(stripped)], title_case(stripped))


def split_list(c, sep: str = ",") -> Column:
    """Split a separated list, trimming white space around items and dropping empty items."""
    items = F.transform(F.split(_col(c), sep), lambda x: strip_ws(x))
    return F.filter(items, lambda x: F.length(x) > 0)

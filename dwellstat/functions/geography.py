"""Display names of geographies, as the indicator tables show them.

A landed name ends with ``, <state name>``. The short form swaps that ending for
the state's abbreviation; the place form also drops a `` city`` or `` town``
that sits directly before the ending; the tract form keeps the text before the
first ``, ``. Only the trailing state is touched, so a county named after its
state keeps its own name (``Norvale County, Norvale`` -> ``Norvale County, NR``).
The state columns come from a join with the state code table on ``state_fips``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE_KINDS = (" city", " town")


def trimmed_name(name: Column | str = "NAME") -> Column:
    """Landed names sometimes carry a trailing blank; display names never do."""
    c = F.col(name) if isinstance(name, str) else name
    return F.trim(c)


def _ends_with_state(name: Column, state_name: Column) -> Column:
    return F.coalesce(name.endswith(F.concat(F.lit(", "), state_name)), F.lit(False))


def short_name(name: Column, state_name: Column, state_abbr: Column) -> Column:
    """``Carrow County, Bellmark`` -> ``Carrow County, BK``; other names unchanged."""
    head = F.substring(name, F.lit(1), F.length(name) - F.length(state_name) - 2)
    return F.when(_ends_with_state(name, state_name), F.concat(head, F.lit(", "), state_abbr)).otherwise(name)


def place_name(name: Column, state_name: Column, state_abbr: Column) -> Column:
    """``Marlow city, Bellmark`` -> ``Marlow, BK``; ``Marlow City`` keeps its case-sensitive word."""
    head = F.substring(name, F.lit(1), F.length(name) - F.length(state_name) - 2)
    has_kind = head.endswith(PLACE_KINDS[0]) | head.endswith(PLACE_KINDS[1])
    head_clean = F.when(has_kind, F.substring(head, F.lit(1), F.length(head) - 5)).otherwise(head)
    return F.when(_ends_with_state(name, state_name), F.concat(head_clean, F.lit(", "), state_abbr)).otherwise(name)


def tract_name(name: Column) -> Column:
    """``Census Tract 12.03, Carrow County, Bellmark`` -> ``Census Tract 12.03`` (whole name if no comma)."""
    return F.substring_index(name, ", ", 1)


def display_geography(name: Column, geo_level: Column, state_name: Column, state_abbr: Column) -> Column:
    """Place form for places, short form for everything else."""
    return F.when(geo_level == "place", place_name(name, state_name, state_abbr)).otherwise(
        short_name(name, state_name, state_abbr))

"""Map column helpers: add or replace entries, remove keys, read with a default."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_put(m: Column | str, entries: Mapping[str, object] | Column) -> Column:
    """The map with ``entries`` added; a new value replaces an existing key's value.

    ``map_concat`` refuses duplicate keys, so replaced keys are filtered out
    of the old map first.
    """
    new = entries if isinstance(entries, Column) else F.create_map(
        *[x for k, v in entries.items() for x in (F.lit(k), F.lit(v))]
    )
    kept = F.map_filter(_col(m), lambda k, _: ~F.array_contains(F.map_keys(new), k))
    return F.map_concat(kept, new)


def map_remove(m: Column | str, keys: Iterable[str]) -> Column:
    """The map without the given keys (absent keys are ignored)."""
    drop = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(_col(m), lambda k, _: ~F.array_contains(drop, k))


def map_get(m: Column | str, key: str, default: object) -> Column:
    """The value of ``key``, or ``default`` when the map lacks it."""
    c = _col(m)
    return F.when(F.map_contains_key(c, F.lit(key)), F.try_element_at(c, F.lit(key))).otherwise(F.lit(default))

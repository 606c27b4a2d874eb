"""Upsert of a source table into a target table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upsert(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str],
                 validate: bool = True) -> DataFrame:
    """``MERGE INTO target USING source ON key WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT``.

    ``source`` must hold each non-NULL key at most once.  A target row whose
    key is in the source takes every other of ``columns`` from the source,
    NULLs included; several target rows with one key are each updated.  Other
    target rows are kept, and source rows with a key in no target row are
    inserted.  Keys compare with ``=``, so NULL keys never match: such source
    rows are inserted and such target rows kept.  Nothing is deleted.

    Updates are a left outer join of the target to the source, which adaptive
    execution can split when one key holds many target rows; inserts are a
    left anti join of the source to the target's distinct keys.  The result is
    a new table.

    With ``validate`` (the default) a source holding a non-NULL key twice raises
    ``ValueError`` before anything is merged; callers whose source is unique by
    construction can skip that extra pass.
    """
    if validate:
        assert_unique_keys(source, key)
    cols = list(columns)
    others = [c for c in cols if c != key]
    s = source.select(F.col(key).alias("_src_key"), *[F.col(c).alias(f"_src_{c}") for c in others],
                      F.lit(True).alias("_in_source"))
    updated = (target.select(*cols).join(s, F.col(key) == F.col("_src_key"), "left")
               .select(F.col(key), *[F.when(F.col("_in_source"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
                                     for c in others]))
    target_keys = target.where(F.col(key).isNotNull()).select(key)
    inserted = source.select(*cols).join(target_keys, key, "left_anti").select(*cols)
    return updated.select(*cols).unionByName(inserted)


def assert_unique_keys(source: DataFrame, key: str) -> None:
    """Raise if a non-NULL key occurs twice in ``source`` (the merge would be ambiguous)."""
    dup = (source.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise ValueError(f"merge source holds key {dup[0][key]!r} more than once")

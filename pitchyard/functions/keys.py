"""Surrogate keys and source names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text form of the version timestamp inside a surrogate key.
SCD_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Columns that hold surrogate keys, where they are texts (competitions also have a numeric competition_id).
SURROGATE_KEYS = ("scd_id", "competition_id", "winner_id", "home_team_id", "away_team_id")


def scd_id(natural_key: Column, valid_from: Column) -> Column:
    """Lower-case hex MD5 of ``<natural key>|<valid_from as yyyy-MM-dd HH:mm:ss.SSSSSS>``.

    Deterministic for a given key and version start, so a re-run produces the
    same surrogate keys.  Needs the session time zone to be UTC.
    """
    return F.md5(F.concat_ws("|", natural_key.cast("string"), F.date_format(valid_from, SCD_TS_FORMAT)))


def pack_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with surrogate keys as 16 bytes instead of 32 digits.

    The digits are most of a fact row and do not compress, so rows travel
    packed and get their digits back with :func:`unpack_keys` when written.
    """
    texts = [name for name, kind in rows.dtypes if name in SURROGATE_KEYS and kind == "string"]
    return rows.withColumns({name: F.unhex(name) for name in texts}) if texts else rows


def unpack_keys(rows: DataFrame) -> DataFrame:
    """Undo :func:`pack_keys`."""
    packed = [name for name, kind in rows.dtypes if name in SURROGATE_KEYS and kind == "binary"]
    return rows.withColumns({name: F.lower(F.hex(name)) for name in packed}) if packed else rows


def source_name_from_path(path: Column) -> Column:
    """The file name of a landed object without its ``.json`` extension."""
    return F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.json$", "")

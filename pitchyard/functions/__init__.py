"""Column expressions: pure functions from Columns to Columns.

They stay inside Spark's code generation (no Python UDFs) and know nothing
about tables; the operators and plans apply them.
"""

from pitchyard.functions.calendar import calendar_columns, datetime_key, week_sunday_start
from pitchyard.functions.cleansing import clean_null_tokens
from pitchyard.functions.keys import scd_id, source_name_from_path
from pitchyard.functions.masks import mask_by_category, mask_by_source, season_progress, winner_name

__all__ = [
    "calendar_columns",
    "clean_null_tokens",
    "datetime_key",
    "mask_by_category",
    "mask_by_source",
    "scd_id",
    "season_progress",
    "source_name_from_path",
    "week_sunday_start",
    "winner_name",
]

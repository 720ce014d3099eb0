"""Row-level rules that blank or derive values from feed metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feeds whose season matchday is not meaningful: the continental cup feed.
DEFAULT_MASKED_FEEDS = ("CL_matches",)

# Competition type whose matches keep their matchday and lose stage and group.
LEAGUE_TYPE = "LEAGUE"


def mask_by_source(value: Column, source_name: Column, masked: Sequence[str] = DEFAULT_MASKED_FEEDS) -> Column:
    """``value`` unless the row's source is in ``masked`` (exact, case-sensitive)."""
    if not masked:
        return value
    return F.when(source_name.isin(list(masked)), F.lit(None)).otherwise(value)


def mask_by_category(
    competition_type: Column, matchday: Column, stage: Column, group: Column
) -> tuple[Column, Column, Column]:
    """(season_matchday, competition_stage, competition_group) by competition type.

    Type exactly ``LEAGUE`` keeps the matchday and blanks stage and group; any
    other non-NULL type does the reverse; a NULL type keeps all three.
    """
    is_league = competition_type == F.lit(LEAGUE_TYPE)
    is_other = competition_type != F.lit(LEAGUE_TYPE)
    season_matchday = F.when(is_other, F.lit(None)).otherwise(matchday)
    competition_stage = F.when(is_league, F.lit(None)).otherwise(stage)
    competition_group = F.when(is_league, F.lit(None)).otherwise(group)
    return season_matchday, competition_stage, competition_group


def season_progress(total: Column, played: Column) -> tuple[Column, Column]:
    """(matches_remaining, status) from a feed's reported totals.

    Remaining is ``total - played`` (NULL if either is NULL, possibly
    negative); status is ``FINISHED`` when remaining is exactly 0 and
    ``ONGOING`` otherwise, including NULL.
    """
    remaining = total - played
    status = F.when(remaining == F.lit(0), F.lit("FINISHED")).otherwise(F.lit("ONGOING"))
    return remaining, status


def winner_name(raw: Column) -> Column:
    """A season winner's name: the raw text, or its ``name`` member when the
    feed sent a JSON object instead of a plain name.  Text that only looks
    like an object is a name."""
    is_object = F.startswith(F.ltrim(raw), F.lit("{")) & F.get_json_object(raw, "$").isNotNull()
    return F.when(is_object, F.get_json_object(raw, "$.name")).otherwise(raw)

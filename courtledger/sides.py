"""Column mappings, unpivoting and lookups for the winner and loser sides of a match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtledger.operators.frames import unpivot_roles
from courtledger.operators.joins import Lookup
from courtledger.schema import MATCHES, SIDES, STATISTIC_NAMES

# Source-to-warehouse column mapping, for columns whose names differ.
STORED_NAMES = {
    **{f"{side}_ht": f"{side}_height" for side in SIDES},
    **{f"{side}_rank_points": f"{side}_points" for side in SIDES},
    **{
        f"{side[0]}_{abbrev.lower()}": f"{side}_{name}"
        for side in SIDES
        for abbrev, name in STATISTIC_NAMES.items()
    },
}
SOURCE_NAMES = {stored: source for source, stored in STORED_NAMES.items()}

# Source column names for the season and the 26 fields of a delivered match.
MATCH_FIELDS = [
    SOURCE_NAMES.get(field.name, field.name) for field in MATCHES.delivered_fields
]


def with_stored_names(df: DataFrame) -> DataFrame:
    """Rename source columns so that every per-side column is named ``<side>_<stored name>``."""
    return df.selectExpr(*(f"`{c}` AS `{STORED_NAMES.get(c, c)}`" for c in df.columns))


def unpivot_sides(
    df: DataFrame, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per match side: ``keep_columns``, the side as ``type``, and ``columns``.

    ``columns`` are stored names without the side prefix, or ``player_id`` and ``opponent_id``. The
    input may use source or stored column names.
    """

    def resolve_column(side: str, opponent_side: str, name: str) -> str:
        id_columns = {"player_id": f"{side}_id", "opponent_id": f"{opponent_side}_id"}
        stored_name = id_columns.get(name, f"{side}_{name}")
        return (
            stored_name
            if stored_name in df.columns
            else SOURCE_NAMES.get(stored_name, stored_name)
        )

    columns_by_side = {
        side: {name: resolve_column(side, opponent_side, name) for name in columns}
        for side, opponent_side in (SIDES, SIDES[::-1])
    }
    return unpivot_roles(df, keep_columns, columns_by_side, label="type")


def _with_side_prefix(
    df: DataFrame, side: str, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    alias_exprs = (f"{name} AS {side}_{name}" for name in columns)
    return df.selectExpr(*keep_columns, f"player_id AS {side}_id", *alias_exprs)


def tournament_lookup(
    tournaments: DataFrame, *columns: str, how: str = "inner"
) -> Lookup:
    """Build a lookup that joins tournament columns on ``tourney_id``."""
    return Lookup(tournaments.select("tourney_id", *columns), ["tourney_id"], how)


def player_lookup(players: DataFrame, *columns: str, how: str = "inner") -> Lookup:
    """Build a lookup that joins player columns on ``player_id``."""
    return Lookup(players.select("player_id", *columns), ["player_id"], how)


def side_player_lookups(
    players: DataFrame, *columns: str, how: str = "inner"
) -> list[Lookup]:
    """Build lookups that join player columns for the winner and loser, prefixed by side."""
    return [
        Lookup(_with_side_prefix(players, side, [], columns), [f"{side}_id"], how)
        for side in SIDES
    ]


def side_ranking_lookups(
    rankings: DataFrame, *columns: str, how: str = "inner"
) -> list[Lookup]:
    """Build lookups that join each side's ranking columns on season, tournament and player."""
    event_keys = ["season", "tourney_id"]
    return [
        Lookup(
            _with_side_prefix(rankings, side, event_keys, columns),
            [*event_keys, f"{side}_id"],
            how,
        )
        for side in SIDES
    ]

"""Schemas for the season files and warehouse tables, including constraints on stored rows."""

from __future__ import annotations

from dataclasses import dataclass

FIRST_SEASON = 1991
LAST_SEASON = 2023

SIDES = ("winner", "loser")

# Playing hands: right, left, ambidextrous, unknown.
HANDS = ("R", "L", "A", "U")

# The nine serve statistics per side, mapped from header abbreviation to stored column name.
STATISTIC_NAMES = {
    "ace": "aces",
    "df": "double_faults",
    "svpt": "serve_points",
    "1stIn": "first_serve_in",
    "1stWon": "first_serve_won",
    "2ndWon": "second_serve_won",
    "SvGms": "service_games",
    "bpSaved": "break_points_saved",
    "bpFaced": "break_points_faced",
}
STATISTICS = tuple(STATISTIC_NAMES.values())
MATCH_STATISTICS = tuple(f"{side}_{name}" for side in SIDES for name in STATISTICS)


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and constraints.

    For a foreign key, ``parent`` is the name of the referenced table.
    """

    name: str
    dtype: str = "string"
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format the fields as a Spark DDL schema string with lowercase column names."""
    return ", ".join(f"`{field.name.lower()}` {field.dtype}" for field in fields)


@dataclass(frozen=True)
class SeasonSource:
    """A set of CSV files named ``<prefix><year>.csv``, with field names matching the header."""

    prefix: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name.lower() for field in self.fields]

    @property
    def delivery_schema(self) -> str:
        """The schema of typed but unvalidated rows, with ``season`` first and dates as strings."""
        fields = (Field(f.name) if f.dtype == "date" else f for f in self.fields)
        return to_ddl((Field("season", "int"), *fields))


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition: columns, natural key and optional surrogate key.

    A table whose key includes ``season`` is a fact table, partitioned by season and loaded by
    overwriting whole partitions. All other tables are dimensions and are upserted by key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    surrogate: str | None = None

    @property
    def seasonal(self) -> bool:
        return "season" in self.key

    @property
    def season_key(self) -> list[str]:
        """The columns that uniquely identify a delivered row across all seasons."""
        return list(self.key) if self.seasonal else ["season", *self.key]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered_fields(self) -> tuple[Field, ...]:
        """The fields supplied by a load: all except the surrogate key."""
        return tuple(field for field in self.fields if field.name != self.surrogate)

    @property
    def value_columns(self) -> list[str]:
        return [
            field.name for field in self.delivered_fields if field.name not in self.key
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _player_fields(side: str) -> tuple[Field, ...]:
    return (
        Field(f"{side}_id"),
        Field(f"{side}_seed", "double"),
        Field(f"{side}_entry"),
        Field(f"{side}_name"),
        Field(f"{side}_hand"),
        Field(f"{side}_ht", "double"),
        Field(f"{side}_ioc"),
        Field(f"{side}_age", "double"),
    )


# The 49 fields of a season's match file, in their usual order.
MATCH_FILES = SeasonSource(
    prefix="tour_matches_",
    fields=(
        Field("tourney_id"),
        Field("tourney_name"),
        Field("surface"),
        Field("draw_size", "double"),
        Field("tourney_level"),
        Field("tourney_date", "date"),
        Field("match_num", "bigint", required=True),
        *_player_fields("winner"),
        *_player_fields("loser"),
        Field("score"),
        Field("best_of", "double"),
        Field("round"),
        Field("minutes", "double"),
        *(
            Field(f"{side[0]}_{abbrev}", "double")
            for side in SIDES
            for abbrev in STATISTIC_NAMES
        ),
        *(
            Field(f"{side}_{name}", "double")
            for side in SIDES
            for name in ("rank", "rank_points")
        ),
    ),
)

# The four warehouse tables, with their column types, string length limits and keys.
TOURNAMENTS = TableSpec(
    name="tournaments",
    fields=(
        Field("tourney_id", required=True, max_length=255),
        Field("tourney_name", required=True, max_length=255),
        Field("tourney_level", max_length=255),
        Field("tourney_date", "date"),
        Field("surface", max_length=255),
        Field("draw_size", "int"),
    ),
    key=("tourney_id",),
)

PLAYERS = TableSpec(
    name="players",
    fields=(
        Field("player_id", required=True, max_length=15),
        Field("name", required=True, max_length=255),
        Field("hand", max_length=5, allowed=HANDS),
        Field("height", "double"),
        Field("ioc", required=True, max_length=5),
        Field("birth_year", "int"),
    ),
    key=("player_id",),
)

MATCHES = TableSpec(
    name="matches",
    fields=(
        Field("match_id", "bigint", required=True),
        Field("season", "int", required=True),
        Field("tourney_id", required=True, max_length=255, parent="tournaments"),
        Field("match_num", "bigint", required=True),
        Field("winner_id", required=True, max_length=15, parent="players"),
        Field("loser_id", required=True, max_length=15, parent="players"),
        Field("score", max_length=255),
        Field("best_of", "int"),
        Field("round", max_length=50),
        Field("minutes", "int"),
        *(Field(name, "int") for name in MATCH_STATISTICS),
    ),
    key=("season", "tourney_id", "match_num"),
    surrogate="match_id",
)

RANKINGS = TableSpec(
    name="rankings",
    fields=(
        Field("ranking_id", "bigint", required=True),
        Field("season", "int", required=True),
        Field("tourney_id", required=True, max_length=255, parent="tournaments"),
        Field("player_id", required=True, max_length=15, parent="players"),
        Field("rank", "double"),
        Field("points", "double"),
    ),
    key=("season", "tourney_id", "player_id"),
    surrogate="ranking_id",
)

DIMENSIONS = (TOURNAMENTS, PLAYERS)
FACTS = (RANKINGS, MATCHES)
TABLES = (*DIMENSIONS, *FACTS)

PLAYER_DETAILS = ("name", "hand", "height", "ioc")

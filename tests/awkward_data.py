"""A small, complete set of input tables covering the edge cases that the schema constraints allow.

All names, results and corrupted lines are synthetic test data.
"""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtledger.schema import MATCH_FILES, MATCH_STATISTICS, SIDES, TABLES, to_ddl
from courtledger.sides import SOURCE_NAMES
from courtledger.sources import data_folder
from courtledger.warehouse.ranking_lists import RANKING_LIST_FILES

SCHEMAS = {
    "season_rows": MATCH_FILES.delivery_schema,
    "season_lines": data_folder.SEASON_LINES_SCHEMA,
    "ranking_lists": RANKING_LIST_FILES.delivery_schema,
    "player_register": data_folder.PLAYER_REGISTER_SCHEMA,
    "removal_keys": data_folder.REMOVAL_KEYS_SCHEMA,
    **{
        f"{s}_{spec.name}": to_ddl(spec.fields)
        for spec in TABLES
        for s in ("stored", "damaged")
    },
}
_ARROW_TYPES = dict(
    string=pa.string(),
    int=pa.int32(),
    bigint=pa.int64(),
    double=pa.float64(),
    date=pa.date32(),
)
HEADER = [field.name for field in MATCH_FILES.fields]

# IDs that differ only in zeros, case or spaces, and two whose UTF-16 order is not code-point order.
PLAYER_IDS = [
    "000000",
    "7",
    "07",
    "10",
    "a",
    "A",
    "a ",
    "",
    "\uff21",
    "\U0001f3be",
    "o'k",
]
PLAYER_IDS += [f"p{number}" for number in range(14)]
HEIGHTS = [None, 1.85, 281.0, 184.5, *(170.0 + 1.5 * step for step in range(21))]
STORED_SEASONS = (1991, 2005, 2015, 2018, 2020, 2021, 2022)


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write each table to a Parquet file. Rows are dicts, or tuples in column order."""
    for name, schema in SCHEMAS.items():
        columns = (column.replace("`", "").split() for column in schema.split(", "))
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns]
        )
        rows = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(arrow_schema.names, row, strict=True))
            )
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def delivered(
    season: int, match_num: int, winner: int = 1, loser: int = 2, **overrides
) -> dict:
    """Build a valid source row for a match between two players, then apply ``overrides``."""
    row = dict(
        season=season, match_num=match_num, tourney_id=f"{season}-1", draw_size=32.0
    )
    row |= dict(tourney_name='Open, "Old Courts"', surface="Hard ", tourney_level="A")
    row |= dict(
        tourney_date=f"{season}0106",
        score="6-4 6-4",
        best_of=3.0,
        round="F",
        minutes=80.5,
    )
    for side, number in zip(SIDES, (winner, loser), strict=True):
        details = dict(
            id=PLAYER_IDS[number], name=f" Plàyer {number}", hand="RLAU"[number & 3]
        )
        details |= dict(ht=HEIGHTS[number], ioc=f"N{season & 1}", age=20.9 + number)
        details |= dict(
            rank=95.0 + number if number else None, rank_points=float(season)
        )
        row |= {f"{side}_{name}": value for name, value in details.items()}
    for index, name in enumerate(MATCH_STATISTICS):
        row[SOURCE_NAMES[name]] = float(
            (index + 3) * (winner + 2 * loser + match_num) % 61
        )
    return row | overrides


def csv_line(
    row: dict, header: list[str] = HEADER, quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    fields = [row.get(name.lower()) for name in header]
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


# One violation per season, so that each validation rule must reject a season on its own.
FAULTS = {
    1992: dict(tourney_id=None),
    1993: dict(tourney_name=None, tourney_id="nameless"),
    1994: dict(tourney_date="19940230", tourney_id="unreal"),
    1995: dict(winner_hand="r", winner_id="lower"),
    1996: dict(loser_hand="", loser_id="blank"),
    1997: dict(winner_ioc="ITALIA", winner_id="long"),
    1998: dict(loser_id=None),
    1999: dict(score="6-4 " * 70 + "\t"),
    2000: dict(match_num=1, minutes=80.6),
    2001: dict(winner_ht=199.0),
    2002: dict(loser_rank=None),
    2003: dict(draw_size=32.2),
    2006: dict(w_ace=2147483647.5),
    2007: dict(winner_hand="X", winner_ioc="ITALIA", winner_id="twice"),
    2008: dict(winner_id="x" * 16, loser_ioc=None),
    2009: dict(tourney_date="00000101", tourney_id="year zero"),
    2010: dict(tourney_date="20100106\n", tourney_id="line end"),
}


def _season_rows() -> list[dict]:
    rows = []
    for season, violation in FAULTS.items():
        rows += [
            delivered(season, 1),
            delivered(season, 3, 3, 4),
            delivered(season, 2) | violation,
        ]
    for season in (2004, 2005, 2015, 2021, 2022, 2023):
        rows += [
            delivered(season, number, number, number + 1) for number in range(1, 12)
        ]
        rows += [delivered(season, 1), delivered(season, 1, winner_entry="Q")]
    rows += [delivered(2021, number, 1 + number % 9, 0) for number in range(20, 90)]
    rows += [
        delivered(
            2023, 2**40, w_ace=-2.5, l_ace=0.49999999999999994, w_df=None, l_df=-0.0
        ),
        delivered(
            2023, 2**40, w_ace=-2.5, l_ace=0.49999999999999994, w_df=None, l_df=0.0
        ),
        delivered(
            2023, 1, 20, 21, tourney_id="2005-1", tourney_date="20221231", surface=None
        ),
        delivered(
            2023, 1, 22, 22, tourney_id="self", tourney_date=None, winner_age=None
        ),
        delivered(2023, 1, tourney_id="ancient", tourney_date="15821010"),
        delivered(2023, 77, winner_age=1e12),
        delivered(
            2011,
            1,
            winner_age=None,
            loser_age=None,
            winner_ioc="\U0001f3be" * 5 + "   ",
        ),
    ]
    return rows


def _season_lines() -> list[tuple]:
    header_line = ",".join(HEADER)
    reordered_cols = ["remarks", *reversed(HEADER)]
    files = {
        f"main/tour_matches_{season}.csv": [
            header_line,
            *(
                csv_line(delivered(season, n, n, n + 1 + (season & 1)))
                for n in (1, 2, 3, 4, 1)
            ),
        ]
        for season in range(1990, 2024)
    }

    def make_line(**overrides) -> str:
        return csv_line(delivered(2016, 9) | overrides)

    files |= {
        "main/tour_matches_2020.csv": [header_line],
        "a b+c%41/\u00e9=1/tour_matches_2015.csv": [
            ",".join(f'"{name}"' for name in reordered_cols),
            csv_line(
                delivered(2015, 7, w_ace="NA", score="n/a"),
                reordered_cols,
                csv.QUOTE_ALL,
            ),
            "",
            csv_line(
                delivered(2015, 8) | dict(match_num="8.0", round="C:\\"), reordered_cols
            ),
        ],
        "tour_matches_2021.csv": [
            header_line,
            csv_line(delivered(2021, 7, 11, 12), HEADER[:24]),
        ],
        "_late/tour_matches_2016.csv": [
            header_line,
            make_line(),
            "",
            make_line() + ",",
            make_line() + ',"open',
            make_line(minutes="1h35"),
            make_line(minutes="7d"),
            make_line(minutes=" 7"),
            make_line(minutes="Infinity"),
            make_line(match_num="1.5"),
            make_line(match_num="NULL"),
            make_line(tourney_date="20161340"),
            "   ",
            header_line,
        ],
        "late/tour_matches_2017.csv": [
            header_line.replace("w_1stIn", "w_1stin"),
            make_line(),
        ],
        "late/tour_matches_2018.csv": [
            header_line,
            csv_line(delivered(2018, 1, score="W/O")),
        ],
        "late/tour_matches_2019.csv": ["tourney_id"],
        "late/tour_matches_qual_2019.csv": [header_line, make_line()],
        "late/old_tour_matches_2019.csv": [header_line, make_line()],
        "late/tour_matches_2019.csv.bak": [header_line, make_line()],
        "notes.txt": ["zeta,Alpha", "text"],
        "deep/" * 60 + "notes.txt": ["zeta", "text"],
        "deep/" * 60
        + "tour_matches_2014.csv": [
            header_line,
            csv_line(delivered(2014, 8, minutes="1e2")),
        ],
    }
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def _generate_stored_tables(rng: random.Random) -> dict[str, list]:
    players = [
        (
            player,
            f"Name {n & 7}",
            [None, *"RLAU"][n % 5],
            HEIGHTS[n],
            f"N{n % 3}",
            1980 + n,
        )
        for n, player in enumerate(PLAYER_IDS)
    ]
    players += [
        (f"c{n}", "Chain", None, None, "N0", None) for n in (3, 1, 4, 0, 5, 9, 2, 6, 8)
    ]
    tournaments = [
        (
            f"{season}-{n}",
            f"Cup {n}",
            level,
            day and date(season, 1, day),
            surface,
            16 * n or None,
        )
        for season in STORED_SEASONS
        for n, (level, day, surface) in enumerate(
            [(None, None, None), ("A", 6, "Hard "), ("G", 6, "clay"), ("A", 5, "Clay")]
        )
    ]
    scores = [
        "6-4 7-6(10)",
        " 6-0  3-1 ret",
        "W/O",
        None,
        "64 [10-7] 6-100",
        "6\u20134 6-4\n",
        "",
    ]
    matchups = []
    for number in range(1, 400):
        season = rng.choice(STORED_SEASONS)
        loser = rng.choice(PLAYER_IDS + PLAYER_IDS[:1] * 12)
        winner = rng.choice(PLAYER_IDS)
        matchups.append((season, f"{season}-{number & 3}", number, winner, loser))
    chain = [player for player, *_ in players if player.startswith("c")][:-1]
    matchups += [
        (1991, "1991-1", 500 + n, *pair) for n, pair in enumerate(zip(chain, chain[1:]))
    ]
    matchups += [(2019, "2018-1", 1, "p1", "p2"), (2019, "2018-1", 2, "p1", "p3")]

    matches, rankings = [], {}
    for number, matchup in enumerate(matchups):
        season, tourney_id, _, winner, loser = matchup
        stats = [rng.choice([None, -1, *range(3, 120, 2)]) for _ in MATCH_STATISTICS]
        details = [
            rng.choice(options) for options in (scores, [3, 5, None], ["F", "f", "SF"])
        ]
        minutes = rng.choice([None, 0, 1190, *range(60, 90)])
        matches.append((3 * number, *matchup, *details, minutes, *stats))
        for player in (winner, loser)[: rng.choice([0, 1, 2, 2])]:
            rank = rng.choice([None, 1.0, 11.0, 26.0, 100.0, 100.5, 1500.0])
            rankings[season, tourney_id, player] = (
                rank,
                rng.choice([None, 0.0, 900.0]),
            )
    return {
        "stored_players": players,
        "stored_tournaments": [*tournaments, ("unplayed", "", None, None, None, None)],
        "stored_matches": matches,
        "stored_rankings": [
            (5 * n, *key, *rankings[key]) for n, key in enumerate(rankings)
        ],
    }


def _corrupt_tables(stored_tables: dict[str, list]) -> dict[str, list]:
    """Copy the stored tables, dropping rows and adding duplicates with up to one value changed."""
    rng, corrupted_tables = random.Random(6), {}
    replacements = dict(
        string=[None, "", "x" * 300, "R" + " " * 300, "unknown"], date=[None]
    )
    for spec in TABLES:
        rows = [
            row if isinstance(row, dict) else dict(zip(spec.columns, row, strict=True))
            for row in stored_tables[f"stored_{spec.name}"][:-1]
        ]
        for row in rng.sample(rows, len(rows) // 4):
            field = rng.choice([spec.fields[0], *spec.fields[:6]])
            value = rng.choice(replacements.get(field.dtype, [None, -1, -len(rows)]))
            rows += [row] * rng.randrange(2) + [
                row | {field.name: value}
            ] * rng.randint(1, 2)
        corrupted_tables[f"damaged_{spec.name}"] = rows
    return corrupted_tables


def generate_tables() -> dict[str, list]:
    rng = random.Random(4)
    ranking_dates = [
        "20180106",
        "20180107",
        "20171231",
        "20180230",
        "2018016",
        None,
        "20210105",
    ]
    stored_tables = _generate_stored_tables(rng)
    return {
        **stored_tables,
        **_corrupt_tables(stored_tables),
        "season_rows": _season_rows(),
        "season_lines": _season_lines(),
        "ranking_lists": [
            (
                rng.choice([2018, 2021]),
                rng.choice(ranking_dates),
                rng.choice([None, 1.0, 2.0, 3.0]),
                rng.choice([None, "unknown", *PLAYER_IDS[:5]]),
                rng.choice([None, -5.0, 10.0]),
            )
            for _ in range(150)
        ],
        "player_register": [
            ("7", "Ana", "Lopez", "R", "19820101", "N1", 1.85),
            ("7", "Ana", "Lopez", "R", "19820101", "N1", 1.85),
            ("07", " ANA ", "L\u00f3pez ", "R", "19820101", "N1", 180.0),
            ("10", "Ana", "Lopez", None, "19820101", "N1", None),
            ("10", "Anna", "Lopes", None, "19820101", "N1", None),
            ("a", "An\U0001f3be", "Lope\U0001f3be", None, "19820101", "N1", None),
            ("A", "\u00c1NA", "L\u00d3PEZ", None, "19820000", "N2", None),
            ("new", "Ana", "Lopez", None, "19820000", "N2", None),
            ("other", "Ana", None, None, "19820101", "N1", None),
            (None, "Ana", "Lopez", None, "19820101", "N1", None),
            ("p1", None, None, None, None, None, None),
        ],
        "removal_keys": [
            ("player", "000000"),
            ("player", "7"),
            ("player", "7"),
            ("player", "unknown"),
            ("player", None),
            ("Player", "10"),
            ("tournament", "2020-0"),
            ("tournament", "2018-1"),
            ("tournament", "a"),
            (None, "A"),
        ],
    }

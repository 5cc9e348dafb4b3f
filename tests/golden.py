"""Two synthetic season files, small enough to compute the expected results by hand."""

from pathlib import Path

from tests.awkward_data import HEADER

_PLAYER_A = "001,1,,Player A,R,198,USA,25.4"
_PLAYER_B = "002,,Q,Player B,L,178,ESP,25.9"
_PLAYER_B_UPDATED = "002,,,Player B,L,180,ESP,26.9"
_PLAYER_C = "003,2,,Player C,R,188,FRA,30.1"
_PLAYER_D = "004,,WC,Player D,,,ITA,"
_PLAYER_E = "005,,,Player E,U,185,GER,20.2"
_PLAYER_F = "006,,,Player F,A,193,AUS,20.7"
_ALPHA_2019 = "2019-01,Alpha Open,Hard,32,A,20181231"
_ALPHA_2020 = "2020-01,Alpha Open,Clay,32,A,20200106"
_BETA_2020 = "2020-02,Beta Cup,,NA,D,20200106"

_DUPLICATE_MATCH = (
    f"{_ALPHA_2019},1,{_PLAYER_A},{_PLAYER_B},6-4 6-4,3,SF,80,"
    "14,2,60,40,32,11,10,1,1,3,4,70,42,28,14,10,4,6,5,4000,80,700"
)
SEASONS = {
    2019: [
        _DUPLICATE_MATCH,
        _DUPLICATE_MATCH,
        f"{_ALPHA_2019},2,{_PLAYER_C},{_PLAYER_D},6-2 6-3,3,SF,65,"
        "8,1,50,33,26,10,9,0,0,1,5,55,30,17,10,8,3,7,9,3000,,",
        f"{_ALPHA_2019},3,{_PLAYER_A},{_PLAYER_C},7-6(4) 7-5,3,F,110,"
        "18,3,80,52,42,15,12,2,2,7,2,78,48,36,16,12,3,4,5,4000,9,3000",
    ],
    2020: [
        f"{_ALPHA_2020},1,{_PLAYER_B_UPDATED},{_PLAYER_E},W/O,3,SF,NA,,,,,,,,,,,,,,,,,,,60,900,150,300",
        f"{_ALPHA_2020},2,{_PLAYER_F},{_PLAYER_B_UPDATED},6-3 6-3,3,F,70,"
        "10,2,54,35,29,11,9,1,1,2,3,61,38,23,10,9,4,7,40,1200,60,900",
        f"{_BETA_2020},1,{_PLAYER_F},{_PLAYER_E},6-4 7-5,3,RR,95,"
        "12,1,66,44,35,12,11,2,2,5,4,72,45,31,13,11,5,7,40,1200,150,300",
    ],
}


def write_season_files(
    output_dir: Path, seasons: dict[int, list[str]] = SEASONS
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for season, lines in seasons.items():
        (output_dir / f"tour_matches_{season}.csv").write_text(
            "\n".join([",".join(HEADER), *lines])
        )
    return str(output_dir)

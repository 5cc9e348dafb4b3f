"""Approximate results stay within error bounds, and models match baselines on held-out data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtledger.analysis.reach import estimate_players_between, write_player_sketches
from courtledger.models.features import compute_career_serve_rates
from courtledger.models.heights import estimate_heights
from courtledger.models.length import DURATION_MODEL, build_duration_examples
from courtledger.models.outcome import OUTCOME_MODEL, build_outcome_examples
from courtledger.models.styles import cluster_serving_styles
from courtledger.operators.sketches import find_frequent_values
from courtledger.plans import exploration, models, models_sql, studies, studies_sql
from courtledger.schema import MATCH_STATISTICS, MATCHES
from courtledger.sources.data_folder import DataFolder
from tests.support import assert_rows_equal, run_duckdb_query, to_rows

RATES = ["ace_rate", "fault_rate", "first_in_rate", "first_won_rate"]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def predict_least_squares(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str], label: str
):
    coefficients = np.linalg.lstsq(
        train[features].assign(one=1.0), train[label], rcond=None
    )[0]
    return test[features].assign(one=1.0) @ coefficients


def split(data_dir: str, examples_sql: str, predictions_df, join_keys: list[str]):
    """Return the train set and the test set with predictions, asserting that none are missing."""
    examples = run_duckdb_query(data_dir, examples_sql).to_pandas()
    test = examples[examples.season > 2018]
    predictions = predictions_df.toPandas()
    merged = test.merge(predictions, on=join_keys, validate="one_to_one")
    assert len(merged) == len(test) == len(predictions) > 0
    assert np.isfinite(merged[predictions.columns[-1]]).all()
    return examples[examples.season <= 2018], merged


def large(*frames: pd.DataFrame) -> bool:
    """Return whether every DataFrame has enough rows for a meaningful error metric."""
    return min(map(len, frames)) >= 1000


def test_approximate_quartiles(spark, data_dir):
    rows = table(data_dir, "season_rows")
    actual = to_rows(exploration.approx_numeric_quartiles(spark, data_dir))
    assert len(actual) == rows.season.nunique() * len(rows.select_dtypes(float).columns)
    rows_by_season = dict(list(rows.groupby("season")))
    for season, name, n, minimum, *quartiles, maximum in actual:
        values = rows_by_season[season][name].dropna().to_numpy()
        assert n == len(values)
        if n == 0:
            assert [minimum, *quartiles, maximum] == [None] * 5
            continue
        assert (minimum, maximum) == (
            values.min(),
            values.max(),
        ) and quartiles == sorted(quartiles)
        for p, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert value in values and (values < value).sum() <= (p + 0.01) * n + 1
            assert (values <= value).sum() >= (p - 0.01) * n - 1


def assert_frequency_estimates(actual: pd.DataFrame, values: pd.Series) -> None:
    counts, n = values.value_counts(), values.count()
    assert actual.field_value.is_unique and (actual.n == n).all()
    assert set(counts[counts >= 0.01 * n].index) <= set(actual.field_value)
    assert set(actual.field_value) <= set(counts[counts >= 0.005 * n].index)
    assert (
        abs(actual.estimated_count - counts[actual.field_value].to_numpy()) <= 0.005 * n
    ).all()


def test_frequent_values(spark, data_dir):
    rows = table(data_dir, "season_rows")
    actual = exploration.approx_frequent_values(spark, data_dir).toPandas()
    for name in exploration.PROFILED_TEXT_FIELDS:
        assert_frequency_estimates(actual[actual.column_name == name], rows[name])


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN pmod(id, 100) = 0 THEN '' WHEN id < 2100 THEN 'early'
                    WHEN pmod(id, 202) = 1 THEN 'rare' ELSE string(id) END AS value"""
    df = spark.range(0, 200_000, 1, 9).selectExpr(value_expr, "string(NULL) AS void")
    assert_frequency_estimates(
        find_frequent_values(df, df.columns).toPandas(), df.toPandas().value
    )


def test_distinct_players(spark, data_dir):
    matches = table(data_dir, "stored_matches")
    actual = to_rows(exploration.approx_distinct_players(spark, data_dir))
    assert {row[:2] for row in actual} == set(matches.season.value_counts().items())
    for season, _, *estimates in actual:
        subsets = (matches[matches.season == season], matches[matches.season <= season])
        for estimate, subset in zip(estimates, subsets, strict=True):
            exact = len({*subset.winner_id, *subset.loser_id})
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_season_range_estimates_read_only_sketches(spark, sample_dir, warehouse):
    sketches = write_player_sketches(DataFolder(spark, sample_dir).matches, warehouse)
    subset = table(sample_dir, "stored_matches").query("2000 <= season <= 2009")
    exact = len({*subset.winner_id, *subset.loser_id})
    assert all("player_sketches" in path for path in sketches.inputFiles())
    assert estimate_players_between(sketches, 2000, 2009) == pytest.approx(
        exact, rel=0.05
    )
    assert estimate_players_between(sketches, 1900, 1901) == 0


@pytest.mark.parametrize("size", [10, 200])
def test_sampled_points(spark, data_dir, size):
    sides = run_duckdb_query(data_dir, studies_sql.HEIGHT_SIDES).to_pandas()
    sampled = studies.sample_scatter_points(spark, data_dir, size).toPandas()
    assert len(sampled.merge(sides, validate="one_to_one")) == len(sampled)
    samples_by_group = dict(list(sampled.groupby(["season", "type"])))
    for group_key, group in sides.groupby(["season", "type"]):
        sample = samples_by_group[group_key]
        assert (
            len(sample) == min(size, len(group))
            and (sample.group_size == len(group)).all()
        )
        tolerance = 5 * group.aces.std(ddof=0) / np.sqrt(size)
        assert sample.aces.mean() == pytest.approx(group.aces.mean(), abs=tolerance)


@pytest.mark.parametrize(
    ("job", "closed_form"),
    [
        (studies.bootstrap_height_aces_band, studies_sql.HEIGHT_BAND),
        (studies.bootstrap_first_serve_band, studies_sql.FIRST_SERVE_BAND),
    ],
    ids=["height", "first_serve"],
)
def test_bootstrap_confidence_band_approximates_closed_form(
    spark, data_dir, job, closed_form
):
    exact = run_duckdb_query(data_dir, closed_form).to_pandas()
    actual = job(spark, data_dir).toPandas()
    merged = exact.merge(actual, on=list(exact.columns[:-4]), suffixes=("_exact", ""))
    assert (
        len(merged) == len(exact) == len(actual)
        and (merged.lower <= merged.upper).all()
    )
    for name in ("x0", "fitted"):
        np.testing.assert_allclose(merged[name], merged[f"{name}_exact"], atol=1e-8)
    width_ratios = (merged.upper - merged.lower) / (
        merged.upper_exact - merged.lower_exact
    )
    assert (
        not large(table(data_dir, "stored_matches"))
        or 0.9 < width_ratios.median() < 1.1
    )


def test_ace_model(spark, data_dir):
    predictions = models.ace_count_model(spark, data_dir)
    train, test = split(
        data_dir, models_sql.ACE_EXAMPLES, predictions, ["match_id", "type", "aces"]
    )
    assert (test.predicted_aces >= 0).all()
    if large(train, test):
        baseline = predict_least_squares(
            train, test, ["height", "serve_points"], "aces"
        )
        assert ((test.predicted_aces - test.aces) ** 2).sum() < (
            (baseline - test.aces) ** 2
        ).sum()


def test_duration_model(spark, data_dir):
    predictions = models.match_length_model(spark, data_dir)
    train, test = split(
        data_dir, models_sql.LENGTH_EXAMPLES, predictions, ["match_id", "minutes"]
    )
    train, test = train.dropna(), test.dropna()
    if large(train, test):
        baseline = predict_least_squares(train, test, ["points"], "minutes")
        mae = (test.predicted_minutes - test.minutes).abs().mean()
        assert mae <= 1.02 * (baseline - test.minutes).abs().mean()


def test_duration_model_is_robust_to_unit_changes(spark, sample_dir, tmp_path):
    matches = DataFolder(spark, sample_dir).matches.withColumn(
        "minutes", F.expr("minutes * 4")
    )
    examples = build_duration_examples(matches)
    train = examples.where("season <= 2018").toPandas().dropna()
    test = (
        DURATION_MODEL.forecast(examples, str(tmp_path / "model")).toPandas().dropna()
    )
    baseline = predict_least_squares(train, test, ["points"], "minutes")
    mae = (test.predicted_minutes - test.minutes).abs().mean()
    assert mae <= 1.02 * (baseline - test.minutes).abs().mean()


@pytest.mark.parametrize(
    "height", ["if(crc32(player_id) % 100 > 0, height / 2.54, height)", "height * 0.7"]
)
def test_height_estimates_are_robust_to_unit_changes(spark, larger_sample_dir, height):
    data = DataFolder(spark, larger_sample_dir)
    estimates = estimate_heights(
        data.matches, data.players.withColumn("height", F.expr(height))
    )
    rates = compute_career_serve_rates(data.matches).select("player_id", "ace_rate")
    labelled = estimates.join(rates, "player_id").toPandas().dropna()
    baseline = predict_least_squares(labelled, labelled, ["ace_rate"], "height")
    mae = (labelled.estimated_height - labelled.height).abs().mean()
    assert (
        len(labelled) >= 300 and mae <= 1.02 * (baseline - labelled.height).abs().mean()
    )


def test_outcome_model(spark, data_dir):
    join_keys = ["match_id", "player_a", "player_b", "a_won"]
    predictions = models.match_outcome_model(spark, data_dir)
    train, test = split(data_dir, models_sql.OUTCOME_EXAMPLES, predictions, join_keys)
    assert test.probability_a.between(0, 1).all()

    def log_loss(df: pd.DataFrame, p: pd.Series) -> float:
        return -np.log(np.where(df.a_won, p, 1 - p)).mean()

    def predict_from_rank(df: pd.DataFrame, weight: float) -> pd.Series:
        return 1 / (1 + np.exp(-weight * df.rank_edge))

    if large(train, test):
        best_weight = min(
            np.linspace(0, 2, 401),
            key=lambda weight: log_loss(train, predict_from_rank(train, weight)),
        )
        assert (
            log_loss(test, test.probability_a)
            <= log_loss(test, predict_from_rank(test, best_weight)) + 0.005
        )


def test_outcome_model_has_no_label_leakage(spark, awkward_dir, tmp_path):
    class SwappedOutcomeDataFolder(DataFolder):
        def read(self, spec):
            renames = {"winner_id": "loser_id", "loser_id": "winner_id"}
            return (
                super()
                .read(spec)
                .toDF(*(renames.get(name, name) for name in spec.columns))
            )

    examples = [
        build_outcome_examples(cls(spark, awkward_dir))
        for cls in (DataFolder, SwappedOutcomeDataFolder)
    ]
    model_dir = str(tmp_path / "model")
    assert OUTCOME_MODEL.train(examples[0].where("a_won"), model_dir)
    original, swapped = (OUTCOME_MODEL.predict(df, model_dir) for df in examples)
    assert_rows_equal(
        swapped["match_id", "probability_a"],
        to_rows(original["match_id", "probability_a"]),
    )

    untrained = OUTCOME_MODEL.forecast(
        examples[0], str(tmp_path / "none"), last_season=1900
    )
    assert_rows_equal(untrained.select("probability_a").distinct(), [(0.5,)])


def test_height_estimates(spark, data_dir):
    serve_rates = run_duckdb_query(data_dir, models_sql.CAREER_SERVE_RATES).to_pandas()
    estimates = models.impute_player_heights(spark, data_dir).toPandas()
    merged = serve_rates.merge(estimates, validate="one_to_one")
    assert (
        len(merged) == len(serve_rates) == len(estimates)
        and np.isfinite(merged.estimated_height).all()
    )
    labelled = merged.dropna()
    if len(labelled) >= 300:
        baseline = predict_least_squares(labelled, labelled, ["ace_rate"], "height")
        mae = (labelled.estimated_height - labelled.height).abs().mean()
        assert mae <= 1.02 * (baseline - labelled.height).abs().mean()


def test_height_estimates_have_no_label_leakage(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    modified_players = data.players.withColumn(
        "height", F.expr("if(player_id = 'p3', 229, height)")
    )
    before, after = (
        dict(
            estimate_heights(data.matches, players)[
                "player_id", "estimated_height"
            ].collect()
        )
        for players in (data.players, modified_players)
    )
    assert before["p3"] == after["p3"] and before != after


def test_serving_style_clusters(spark, data_dir):
    actual = models.serve_style_clusters(spark, data_dir).toArrow()
    serve_rates = run_duckdb_query(data_dir, models_sql.CAREER_SERVE_RATES)
    assert_rows_equal(
        actual.drop_columns("cluster"),
        to_rows(serve_rates.select(["player_id", *RATES])),
    )
    rates = actual.to_pandas()[RATES].to_numpy()
    labels = actual["cluster"].to_numpy()
    points = (rates - rates.mean(axis=0)) / rates.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        initial_centroids = rng.choice(points, 4, replace=False)
        trial_labels = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            trial_labels = squared_distances(trial_labels).argmin(axis=1)
        costs.append(squared_distances(trial_labels).min(axis=1).sum())
    assert set(labels) == {0, 1, 2, 3}
    assert squared_distances(labels)[np.arange(len(labels)), labels].sum() <= 1.5 * min(
        costs
    )
    assert np.mean(squared_distances(labels).argmin(axis=1) == labels) >= 0.98

    repartitioned = DataFolder(spark, data_dir).read(MATCHES).repartition(5)
    assert_rows_equal(
        cluster_serving_styles(repartitioned, seed=0).players, to_rows(actual)
    )


@pytest.mark.parametrize(("aces", "n_styles"), [("9", 1), ("int(id)", 2)])
def test_clustering_with_fewer_distinct_points_than_clusters(spark, aces, n_styles):
    stat_exprs = (
        f"{aces if name == 'winner_aces' else 9} AS {name}" for name in MATCH_STATISTICS
    )
    matches = spark.range(100).selectExpr(
        "'a' AS winner_id", "'b' AS loser_id", *stat_exprs
    )
    styles = cluster_serving_styles(matches, seed=0)
    assert (styles.players.count(), styles.centres.count()) == (2, n_styles)


def test_principal_components(spark, data_dir):
    columns = ["minutes", *MATCH_STATISTICS]
    complete_rows = table(data_dir, "stored_matches")[columns].dropna()
    _, singular_values, components = np.linalg.svd(
        (complete_rows - complete_rows.mean()) / complete_rows.std(), False
    )
    expected = [
        (k + 1, name, loading * np.sign(max(components[k], key=abs)), variance_ratio)
        for k, variance_ratio in enumerate(
            (singular_values**2 / (singular_values**2).sum())[:3]
        )
        for name, loading in zip(columns, components[k], strict=True)
    ]
    assert_rows_equal(models.serve_principal_components(spark, data_dir), expected)

"""The whole regression run over a sale feed, as a short series of Spark jobs.

Every stage that later stages read more than once is written to a table in
the run folder and read back: the current sales, the prepared feature table
with its split flag, and the predictions.  Re-reading the written files cuts
the lineage, so a lost executor costs a re-read, not a recomputation from the
raw feed, and the fitting passes scan a compact columnar table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.numeric import clip_at_zero
from tabreg.functions.quantiles import interpolated_quantiles
from tabreg.operators import evaluate as ev
from tabreg.operators import names as nm
from tabreg.operators import price_index as px
from tabreg.operators import profile as pr
from tabreg.operators.feature_search import comoments, forward_steps
from tabreg.operators.models import ForestParams, LinearFit, fit_forest, fit_linear, predict
from tabreg.operators.prepare import PreparationModel, fit_preparation
from tabreg.operators.sales import conflicting_rows, current_sales, priced_sales, target_quarantine, tied_keys
from tabreg.operators.schema import choose_features, validate_sales
from tabreg.operators.split import train_test_split
from tabreg.plans.fitted import FittedRun
from tabreg.session import new_work_dir, table_path, write_table
from tabreg.spec import FOREST, LINEAR, SALES_SPEC, FeatureSpec


@dataclass
class CurrentSales:
    current: DataFrame
    conflicts: DataFrame | None


def build_current_sales(
    records: DataFrame,
    out_dir: str,
    key: str = "Id",
    time_col: str = "received_at",
    conflicts: bool = True,
    keep: list[str] | None = None,
) -> CurrentSales:
    """Write the current sales table (and, if asked, the conflicts table) of a feed to ``out_dir``.

    ``keep`` names the columns of the current table (all by default); conflicts
    always have all.
    """
    rows = current_sales(records, key, time_col, keep)
    current = write_table(rows, table_path(out_dir, "current_sales"))
    return CurrentSales(current, write_conflicts(records, out_dir, key, time_col) if conflicts else None)


def write_conflicts(records: DataFrame, out_dir: str, key: str = "Id", time_col: str = "received_at") -> DataFrame:
    """Write the conflicts table of a feed to ``out_dir``.

    The keys in conflict are written first: where they are few, Spark then finds their rows without moving the feed.
    """
    tied = write_table(tied_keys(records, key, time_col), table_path(out_dir, "tied_keys"))
    return write_table(conflicting_rows(records, tied, key, time_col), table_path(out_dir, "sale_conflicts"))


@dataclass
class PricedSales:
    priced: DataFrame
    quarantine: DataFrame | None


def split_priced(current: DataFrame, out_dir: str, spec: FeatureSpec = SALES_SPEC, quarantine: bool = True) -> PricedSales:
    """Write the priced sales (usable target) and, if asked, the quarantined ones."""
    priced = write_table(priced_sales(current, spec.target), table_path(out_dir, "priced_sales"))
    held = None
    if quarantine:
        held = write_table(target_quarantine(current, spec.key, spec.target), table_path(out_dir, "target_quarantine"))
    return PricedSales(priced, held)


@dataclass
class PreparedSplit:
    """The prepared feature table with ``is_test``, and the preparation fitted for it."""

    table: DataFrame
    preparation: PreparationModel
    n_rows: int
    n_test: int


def prepare_and_split(
    priced: DataFrame,
    out_dir: str,
    spec: FeatureSpec = SALES_SPEC,
    test_size: float = 0.2,
    seed: int = 42,
    fit_on: str = "all",
    on_unseen: str = "error",
) -> tuple[PreparedSplit, DataFrame | None]:
    """Split the priced rows, fit the preparation (on all rows or training rows only) and write the matrix.

    With ``fit_on='train'`` the fitted state comes from training rows only;
    a test row with a category unseen in training raises, or with
    ``on_unseen='quarantine'`` is left out and returned as the second value.
    """
    n = priced.count()
    flagged = train_test_split(priced.select(spec.key, *spec.features, spec.target), spec.key, test_size, seed, n)
    if fit_on == "all":
        fit_rows = priced
    elif fit_on == "train":
        fit_rows = write_table(flagged.where(~F.col("is_test")), table_path(out_dir, "_train_rows"))
    else:
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
    preparation = fit_preparation(fit_rows, spec)
    unseen = None
    if on_unseen == "quarantine":
        prepared, unseen_rows = preparation.transform(flagged, [spec.key, spec.target, "is_test"], on_unseen="quarantine")
        unseen = write_table(
            unseen_rows.select(spec.key, *[F.col(f"_{c}_filled").alias(c) for c in spec.categorical], "is_test"),
            table_path(out_dir, "unseen_category_rows"),
        )
    else:
        prepared = preparation.transform(flagged, [spec.key, spec.target, "is_test"], on_unseen=on_unseen)
    table = write_table(
        prepared.select(spec.key, *spec.matrix, spec.target, "is_test"),
        table_path(out_dir, "prepared_features"),
    )
    n_test = table.where("is_test").count()
    return PreparedSplit(table, preparation, n - (unseen.count() if unseen is not None else 0), n_test), unseen


@dataclass
class PriceRun:
    spec: FeatureSpec
    out_dir: str
    current: DataFrame
    priced: DataFrame
    quarantine: DataFrame
    prepared: PreparedSplit
    models: dict
    predictions: DataFrame
    scores: DataFrame
    leaderboard: DataFrame
    importances: DataFrame | None
    board_rows: list = field(default_factory=list)

    @property
    def train(self) -> DataFrame:
        return self.prepared.table.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.prepared.table.where("is_test")

    @property
    def winner(self) -> str:
        return self.board_rows[0]["model"]

    @property
    def fitted(self) -> FittedRun:
        """What later sessions need for pricing; save it to keep it."""
        return FittedRun(self.prepared.preparation, self.models, self.winner)


def fit_models(train: DataFrame, spec: FeatureSpec, forest_params: ForestParams | None = None) -> dict:
    linear = fit_linear(train, spec.matrix, spec.target)
    forest = fit_forest(train, spec.matrix, spec.target, spec.key, forest_params)
    return {LINEAR: linear, FOREST: forest}


def run_price_model(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str | None = None,
    spec: FeatureSpec = SALES_SPEC,
    forest_params: ForestParams | None = None,
    test_size: float = 0.2,
    seed: int = 42,
) -> PriceRun:
    """Current sales, validate, quarantine missing targets, prepare, split, fit both models, score, rank.

    Only the key, the time of receipt, the features and the target of a sale are
    carried along; all its columns still decide which version is current.
    """
    out_dir = out_dir or new_work_dir(spark, "price_model_run")
    if not spec.continuous or not spec.categorical:
        spec = choose_features(records, spec)
    needed = {spec.key, "received_at", *spec.features, spec.target}
    columns = [c for c in records.columns if c in needed]
    cs = build_current_sales(records, out_dir, spec.key, conflicts=False, keep=columns)
    validate_sales(cs.current, spec, strict=True, n_cols=len(records.columns))
    ps = split_priced(cs.current, out_dir, spec)
    prepared, _ = prepare_and_split(ps.priced, out_dir, spec, test_size, seed)
    train = prepared.table.where(~F.col("is_test"))
    test = prepared.table.where("is_test")
    models = fit_models(train, spec, forest_params)
    predictions = write_table(
        ev.predict_clipped(models, test, spec.matrix, spec.key, spec.target), table_path(out_dir, "predictions")
    )
    scores = write_table(ev.evaluate_models(predictions), table_path(out_dir, "scores"))
    board = write_table(ev.leaderboard(scores), table_path(out_dir, "leaderboard"))
    board_rows = board.orderBy("rank").collect()
    importances = None
    if ev.forest_wins(board_rows):
        importances = write_table(
            ev.feature_importance(spark, models[FOREST], list(spec.matrix)), table_path(out_dir, "feature_importance")
        )
    return PriceRun(
        spec, out_dir, cs.current, ps.priced, ps.quarantine, prepared, models, predictions, scores, board, importances, board_rows
    )


def score_listings(run: PriceRun, listings: DataFrame, listing_key: str = "listing_id"):
    """Price listings with the run's preparation and winning model.

    Returns ``(scored, quarantined)``: scored rows ``(listing_key, model,
    predicted_price)`` and the listings whose filled categories were not seen
    in fitting.
    """
    return score_with(run.prepared.preparation, run.models[run.winner], run.winner, listings, listing_key)


def score_with(preparation: PreparationModel, model, model_name: str, listings: DataFrame, listing_key: str = "listing_id"):
    spec = preparation.spec
    prepared, unseen = preparation.transform(listings, [listing_key], on_unseen="quarantine")
    scored = predict(model, prepared, spec.matrix, "_p").select(
        listing_key, F.lit(model_name).alias("model"), clip_at_zero("_p").alias("predicted_price")
    )
    quarantined = unseen.select(
        listing_key, *[F.col(f"_{c}_filled").alias(c) for c in spec.categorical], F.lit("unseen_category").alias("reason")
    )
    return scored, quarantined


def write_results(spark: SparkSession, run: PriceRun, results_dir: str, top_k: int = 8, bins: int = 30) -> DataFrame:
    """Write each result table to its own folder below ``results_dir``, replacing earlier ones.

    Profiles describe the current sales.  Returns ``(table_name, n_rows)``.
    """
    spec = run.spec
    current = run.current
    tables = {
        "target_histogram": pr.histogram(current, [spec.target], bins),
        "target_log_histogram": pr.log_histogram(current, spec.target, bins),
        "feature_histograms": pr.histogram(current, list(spec.continuous), bins),
        "category_top_values": pr.top_values(current, list(spec.categorical), top_k),
        "predicted_vs_actual": ev.predicted_vs_actual(run.predictions, run.scores, spec.key),
        "leaderboard": run.leaderboard,
    }
    if run.importances is not None:
        tables["feature_importance"] = run.importances
    rows = []
    for name, df in tables.items():
        written = write_table(df, table_path(results_dir, name))
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def linear_on_all(priced: DataFrame, spec: FeatureSpec = SALES_SPEC) -> tuple[PreparationModel, LinearFit, DataFrame]:
    """Preparation and least squares fitted on every priced row (no hold-out)."""
    preparation = fit_preparation(priced, spec)
    prepared = preparation.transform(priced, [spec.key, spec.target], on_unseen="error")
    return preparation, fit_linear(prepared, spec.matrix, spec.target), prepared


_BACKTEST = "test_year bigint, n_train bigint, n_test bigint, n_unseen bigint, linear_rmsle double, forest_rmsle double"


def yearly_backtest(
    priced: DataFrame,
    out_dir: str,
    spec: FeatureSpec = SALES_SPEC,
    year: str = "YrSold",
    forest_params: ForestParams | None = None,
    side_by_side: int = 10,
) -> DataFrame:
    """How well models that know only earlier years would have priced each year's sales.

    For every year but the first, preparation and both models are fitted on the sales of all earlier
    years alone.  Sales with a category that none of those has are counted but not scored.  The
    predictions of a year are written to ``<out_dir>/<year>``.  Sales without a year take no part.
    Years don't depend on each other, so ``side_by_side`` of them are fitted at a time.
    """
    spark = priced.sparkSession
    years = sorted(r[0] for r in priced.select(year).where(F.col(year).isNotNull()).distinct().collect())

    def score(tested: int) -> tuple:
        earlier = priced.where(F.col(year) < tested)
        preparation = fit_preparation(earlier, spec)
        columns = [spec.key, spec.target]
        train = write_table(preparation.transform(earlier, columns), table_path(out_dir, f"{tested}/train"))
        test, unseen = preparation.transform(priced.where(F.col(year) == tested), columns, on_unseen="quarantine")
        models = fit_models(train, spec, forest_params)
        predictions = ev.predict_clipped(models, test, spec.matrix, spec.key, spec.target)
        predictions = write_table(predictions, table_path(out_dir, f"{tested}/predictions"))
        scores = {r["model"]: r for r in predictions.groupBy("model").agg(F.count(F.lit(1)).alias("n"), ev.rmsle_expr(places=None).alias("rmsle")).collect()}
        n_test = scores[LINEAR]["n"] if scores else 0
        return tested, models[LINEAR].n_rows, n_test, unseen.count(), *[scores[m]["rmsle"] if scores else None for m in (LINEAR, FOREST)]

    # The last years have most to learn from, so they start first.
    with ThreadPoolExecutor(side_by_side) as pool:
        rows = list(pool.map(inheritable_thread_target(spark)(score), years[:0:-1]))
    return spark.createDataFrame(rows[::-1], _BACKTEST)


def price_listing_ranges(run: PriceRun, listings: DataFrame, share: float = 0.9) -> DataFrame:
    """Prices of listings by the winning model, in ranges that held ``share`` of the test sales."""
    errors = ev.log_errors(run.predictions.where(F.col("model") == run.winner))
    outside = (1 - share) / 2
    low, high = interpolated_quantiles(errors, ["error"], [round(outside, 12), round(1 - outside, 12)])["error"]
    scored, _ = score_listings(run, listings)
    return ev.price_ranges(scored, low, high)


def forward_feature_search(priced: DataFrame, spec: FeatureSpec, columns: list[str], most: int = 10) -> DataFrame:
    """``(step, column, r2)`` of a forward search among ``spec``'s features, with ties in the order of ``columns``.

    Features are prepared as for the models; those without any value are no candidates.
    """
    preparation = fit_preparation(priced, spec)
    n_rows = priced.count()
    held = [c for c in columns if preparation.n_filled[c] < n_rows]
    prepared = preparation.transform(priced, [spec.target])
    matrix = comoments(prepared, [*[f"{c}_scaled" if c in spec.continuous else f"{c}_encoded" for c in held], spec.target])
    return priced.sparkSession.createDataFrame(forward_steps(matrix, held, most), "step int, column string, r2 double")


def price_index(priced: DataFrame, spec: FeatureSpec = SALES_SPEC, year: str = "YrSold", month: str = "MoSold") -> DataFrame:
    """``(year, month, n_sales, price_index)`` of all sales but those with suspect prices.

    Gaps are filled as for the models, and spellings of one name share its effect.
    """
    preparation = fit_preparation(priced, spec)
    suspect = nm.suspect_prices(priced, spec.key, price=spec.target).select(spec.key)
    sales = priced.join(suspect, spec.key, "left_anti")
    sales = sales.select(
        F.struct(year, month).alias("month"),
        F.log1p(F.greatest(F.col(spec.target), F.lit(0)).cast("double")).alias("log_price"),
        *[preparation.scaled(c).alias(c) for c in spec.continuous],
        *[preparation.filled_categorical(c).alias(c) for c in spec.categorical],
    )
    for c in spec.categorical:
        sales = nm.with_normal_form(sales, c, f"{c}_name")
    found = px.price_index(sales, list(spec.continuous), [f"{c}_name" for c in spec.categorical], "month", "log_price")
    return found.select("month.*", "n_sales", "price_index")

"""Schema-level operators: column roles, feature choice, entry validation, projections, shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.spec import FeatureSpec

CONTINUOUS = "continuous"
CATEGORICAL = "categorical"


def column_role(field: T.StructField, spec: FeatureSpec) -> str:
    """Role of one column: key, target, continuous (numbers), categorical (text) or other."""
    if field.name == spec.key:
        return "key"
    if field.name == spec.target:
        return "target"
    if isinstance(field.dataType, T.NumericType):
        return CONTINUOUS
    if isinstance(field.dataType, T.StringType):
        return CATEGORICAL
    return "other"


def column_roles(df: DataFrame, spec: FeatureSpec) -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, column_role(f, spec)) for i, f in enumerate(df.schema.fields)]


def classify_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``(position, column, role)`` for every column in schema order; names match case-sensitively."""
    return df.sparkSession.createDataFrame(column_roles(df, spec), "position int, column string, role string")


def choose_features(df: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """Pick ``spec.per_role`` features of each role: preferred names first, then schema order.

    Raises ``ValueError`` when a role has fewer candidates than wanted.
    """
    roles = column_roles(df, spec)
    chosen = {}
    for role, preferred in ((CONTINUOUS, spec.preferred_continuous), (CATEGORICAL, spec.preferred_categorical)):
        candidates = [name for _, name, r in roles if r == role]
        picked = [p for p in preferred if p in candidates][: spec.per_role]
        picked += [c for c in candidates if c not in picked][: spec.per_role - len(picked)]
        if len(picked) < spec.per_role:
            raise ValueError(f"need at least {spec.per_role} {role} features, found {len(picked)}")
        chosen[role] = picked
    return spec.with_features(chosen[CONTINUOUS], chosen[CATEGORICAL])


def select_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``(role, rank, column)`` of the chosen features."""
    chosen = choose_features(df, spec)
    rows = [(CONTINUOUS, i + 1, c) for i, c in enumerate(chosen.continuous)]
    rows += [(CATEGORICAL, i + 1, c) for i, c in enumerate(chosen.categorical)]
    return df.sparkSession.createDataFrame(rows, "role string, rank int, column string")


def project_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Key, chosen features and target, unprocessed."""
    return df.select(spec.key, *spec.continuous, *spec.categorical, spec.target)


class ValidationError(ValueError):
    """A table failed an entry rule; ``rule`` names it."""

    def __init__(self, rule: str, observed, message: str):
        super().__init__(f"{rule}: {message} (observed {observed})")
        self.rule = rule
        self.observed = observed


def _rule_rows(spark: SparkSession, checks: list[tuple[str, int, bool, str]], strict: bool, stop_rules=None) -> DataFrame:
    if strict:
        for rule, observed, passed, message in checks:
            if not passed and (stop_rules is None or rule in stop_rules):
                raise ValidationError(rule, observed, message)
    return spark.createDataFrame([(r, int(o), bool(p)) for r, o, p, _ in checks], "rule string, observed bigint, passed boolean")


def _entry_checks(df: DataFrame, target: str, min_rows: int, min_cols: int, n_rows: int, n_cols: int | None = None):
    has_target = 1 if target in df.columns else 0
    n_cols = len(df.columns) if n_cols is None else n_cols
    return [
        ("has_target", has_target, has_target == 1, f"target column '{target}' not found"),
        ("min_rows", n_rows, n_rows > min_rows, f"need more than {min_rows} rows"),
        ("min_columns", n_cols, n_cols > min_cols, f"need more than {min_cols} columns"),
    ]


def validate_dataset(df: DataFrame, target: str = "SalePrice", min_rows: int = 1000, min_cols: int = 10, strict: bool = False) -> DataFrame:
    """The three entry rules: target present, more than ``min_rows`` rows and ``min_cols`` columns.

    Returns ``(rule, observed, passed)``; in strict mode the first failing rule raises.
    """
    n_rows = df.count()
    return _rule_rows(df.sparkSession, _entry_checks(df, target, min_rows, min_cols, n_rows), strict)


STOP_RULES = ("has_target", "min_rows", "min_columns", "key_unique")


def validate_sales(df: DataFrame, spec: FeatureSpec, min_rows: int = 1000, min_cols: int = 10, strict: bool = False, n_cols: int | None = None) -> DataFrame:
    """Entry rules of a modelling run over the current table.

    ``n_cols`` is the column count to judge where ``df`` holds only some of the table's columns.

    Adds ``key_unique`` (rows whose key is null or repeated) and
    ``target_complete`` (rows with a null target) to the three entry rules.
    All counts come from one grouped aggregate over the key.  In strict mode a
    failure of the table shape or of the key stops the run; missing targets
    are quarantined rather than fatal.
    """
    agg = [F.count(F.lit(1)).alias("_n")]
    if spec.target in df.columns:
        agg.append(F.count_if(F.col(spec.target).isNull()).alias("_nt"))
    per_key = df.groupBy(spec.key).agg(*agg)
    outer = [
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(spec.key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("bad_keys"),
    ]
    if spec.target in df.columns:
        outer.append(F.coalesce(F.sum("_nt"), F.lit(0)).alias("null_targets"))
    row = per_key.agg(*outer).first()
    checks = _entry_checks(df, spec.target, min_rows, min_cols, row["n_rows"], n_cols)
    checks.append(("key_unique", row["bad_keys"], row["bad_keys"] == 0, f"key '{spec.key}' is null or repeated"))
    null_targets = row["null_targets"] if spec.target in df.columns else row["n_rows"]
    checks.append(("target_complete", null_targets, null_targets == 0, f"target '{spec.target}' has missing values"))
    return _rule_rows(df.sparkSession, checks, strict, STOP_RULES)


def table_shape(df: DataFrame) -> DataFrame:
    """``(n_rows, n_cols)`` of a table; the row count is one aggregate."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumn("n_cols", F.lit(len(df.columns)).cast("bigint"))


def table_shapes(spark: SparkSession, shapes: list[tuple[str, int, int]]) -> DataFrame:
    """``(table_name, n_rows, n_cols)`` rows from shapes already counted."""
    return spark.createDataFrame(shapes, "table_name string, n_rows bigint, n_cols bigint")

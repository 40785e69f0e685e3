"""Column roles of a regression table."""

from __future__ import annotations

from dataclasses import dataclass

# Preferred feature names, in order of preference, for each role.
PREFERRED_CONTINUOUS = ("GrLivArea", "TotalBsmtSF", "LotArea", "GarageArea")
PREFERRED_CATEGORICAL = ("Neighborhood", "HouseStyle", "BldgType", "RoofStyle")

LINEAR = "Linear Regression"
FOREST = "Random Forest"
# Declaration order of the models; it breaks ties between equal rounded scores.
MODEL_ORDER = (LINEAR, FOREST)


@dataclass(frozen=True)
class FeatureSpec:
    """Names of the key, the target and the chosen features of a table.

    ``continuous`` and ``categorical`` hold the chosen feature columns; when
    empty they are chosen from the schema by :func:`tabreg.operators.schema.select_features`.
    """

    key: str = "Id"
    target: str = "SalePrice"
    continuous: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    preferred_continuous: tuple[str, ...] = PREFERRED_CONTINUOUS
    preferred_categorical: tuple[str, ...] = PREFERRED_CATEGORICAL
    per_role: int = 2
    unknown_category: str = "Unknown"

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.continuous) + tuple(self.categorical)

    @property
    def scaled(self) -> tuple[str, ...]:
        return tuple(f"{c}_scaled" for c in self.continuous)

    @property
    def encoded(self) -> tuple[str, ...]:
        return tuple(f"{c}_encoded" for c in self.categorical)

    @property
    def matrix(self) -> tuple[str, ...]:
        """Prepared feature columns: scaled continuous, then encoded categorical."""
        return self.scaled + self.encoded

    def with_features(self, continuous, categorical) -> "FeatureSpec":
        return FeatureSpec(
            key=self.key,
            target=self.target,
            continuous=tuple(continuous),
            categorical=tuple(categorical),
            preferred_continuous=self.preferred_continuous,
            preferred_categorical=self.preferred_categorical,
            per_role=self.per_role,
            unknown_category=self.unknown_category,
        )


# The house-sales table: living and basement area, neighbourhood and style.
SALES_SPEC = FeatureSpec(
    continuous=("GrLivArea", "TotalBsmtSF"),
    categorical=("Neighborhood", "HouseStyle"),
)

"""A fitted run that outlives its session: the preparation, both models and which of them ranked first.

``run_price_model(...).fitted.save(path)`` stores it once.  ``FittedRun.load`` reads it in any
later session, which needs nothing else to price listings, in batch or as a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.numeric import clip_at_zero
from tabreg.operators.forest import Forest
from tabreg.operators.models import LinearFit, predict
from tabreg.operators.prepare import PreparationModel
from tabreg.session import table_path
from tabreg.spec import FOREST, LINEAR


@dataclass
class FittedRun:
    """Fitted preparation, models by name, and the name of the model that ranked first."""

    preparation: PreparationModel
    models: dict
    winner: str

    def save(self, path: str) -> None:
        """Write everything below ``path``; the winner's name is last, so a folder cut short won't load."""
        spark = self.preparation.dictionary.sparkSession
        self.preparation.save(table_path(path, "preparation"))
        self.models[LINEAR].save(table_path(path, "linear"), spark)
        self.models[FOREST].save(table_path(path, "forest"), spark)
        spark.createDataFrame([(self.winner,)], "winner string").coalesce(1).write.mode("overwrite").parquet(table_path(path, "winner"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedRun":
        """Read a stored run; nothing is fitted again."""
        models = {
            LINEAR: LinearFit.load(spark, table_path(path, "linear")),
            FOREST: Forest.load(spark, table_path(path, "forest")),
        }
        winner = spark.read.parquet(table_path(path, "winner")).first()["winner"]
        return cls(PreparationModel.load(spark, table_path(path, "preparation")), models, winner)

    def price(self, listings: DataFrame, listing_key: str = "listing_id", models: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
        """Prices of listings by each of ``models`` (all by default), and the listings not priced.

        The first table has ``(model, listing_key, predicted_price)``, negative prices raised to 0.
        The second holds listings with a filled category that was not seen in fitting.
        Every listing is prepared once, whatever the number of models.
        """
        spec, names = self.preparation.spec, models or list(self.models)
        priced, unseen = self.preparation.transform(listings, [listing_key], on_unseen="quarantine")
        for i, name in enumerate(names):
            priced = predict(self.models[name], priced, spec.matrix, f"_price_{i}")
        each = [F.struct(F.lit(name).alias("model"), clip_at_zero(f"_price_{i}").alias("predicted_price")) for i, name in enumerate(names)]
        priced = priced.select(listing_key, F.inline(F.array(*each))).select("model", listing_key, "predicted_price")
        filled = [F.col(f"_{c}_filled").alias(c) for c in spec.categorical]
        return priced, unseen.select(listing_key, *filled, F.lit("unseen_category").alias("reason"))

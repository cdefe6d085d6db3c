"""Models as lazy query plans over the source tables, for querying without a built warehouse."""

from datetime import date
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.catalog import define_models
from tillhouse.models.intermediate import with_derived_measures
from tillhouse.sources.files import FileSource
from tillhouse.sources.schemas import SNAPSHOT_DAY, Tables


class LiveModels:
    """Provides any model or source table by name, without materializing it.

    Column pruning and predicate pushdown therefore apply all the way down to the source scan.
    """

    def __init__(self, source: Tables, as_of: date | None = None):
        self._source = source
        self._models = define_models(as_of)
        self._plans: dict[str, DataFrame] = {}
        self._planning = RLock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._planning:
            if name not in self._plans:
                self._plans[name] = self._plan(name)
            return self._plans[name]

    def _plan(self, name: str) -> DataFrame:
        model = self._models.get(name)
        return (
            model.build(*map(self._input, model.inputs))
            if model
            else self._source[name]
        )

    def _input(self, name: str) -> DataFrame:
        # Skip the product and region joins, as no downstream model uses their attributes. They are
        # on primary keys and preserve every row, but Spark cannot infer that and eliminate them.
        if name == "int_sales_enriched":
            return with_derived_measures(self["stg_sales"])
        return self[name]


def load_live_models(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DAY
) -> LiveModels:
    """Return live models backed by a directory of Parquet extracts."""
    return LiveModels(FileSource(spark, source_dir), as_of)

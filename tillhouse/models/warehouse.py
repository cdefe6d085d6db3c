"""Warehouse storage for raw tables, models and job state, with one directory per layer."""

from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.catalog import Model, define_models
from tillhouse.operators.frames import count_rows_by_name
from tillhouse.sources.schemas import RAW_TABLES, SNAPSHOT_DAY, Tables
from tillhouse.storage.folder import Folder
from tillhouse.storage.ranges import kept_in_ranges, sort_within_files
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.table import MissingTableError, Table
from tillhouse.tasks import limit_aggregation_task_size, limit_task_size

# Warehouse directories that hold tables. A sibling "state" directory holds job checkpoints.
LAYERS = ("raw", "intermediate", "marts", "reports", "quality", "history", "live")


class RowCountError(RuntimeError):
    """A table was not published because its row count differs from its source's."""


class Warehouse:
    """A warehouse stored under ``root``. Index it by name to read a raw table or a built model.

    ``as_of`` is the reference date for ages and future-date checks, and defaults to today. ``raw``
    provides externally landed tables that replace the warehouse's own raw layer, and ``raw_origin``
    is their optional lineage, as returned by ``origin``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: date | None = None,
        raw: Tables | None = None,
        models: Mapping[str, Model] | None = None,
        raw_origin: dict | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.as_of = as_of
        self.models = models or define_models(as_of)
        self._raw = raw
        self._raw_origin = raw_origin or {}

    def __getitem__(self, name: str) -> DataFrame:
        model = self.models.get(name)
        if model is None and self._raw is not None:
            return self._raw[name]
        if model is not None and model.stored_as == "view":
            return self._plan(model)
        return self.table(name).read()

    def table(self, name: str, layer: str | None = None) -> Table:
        """Return the ``Table`` for a model or raw table, or for any other name in ``layer``."""
        layer = layer or (self.models[name].layer if name in self.models else "raw")
        return Table(self.root / layer / name)

    def state(self, job: str) -> Folder:
        """Return the directory for the state a job needs to resume after a restart."""
        return self.root / "state" / job

    def origin(self, name: str) -> dict:
        """Return a model's lineage: its ``ecom_sales`` version and whether it is ``screened``."""
        model = self.models.get(name)
        if model is not None:
            if model.stored_as == "view":
                return self._origin_of_inputs(model)
            metadata = self.table(name).version().notes
            return {
                key: metadata[key]
                for key in ("ecom_sales", "screened")
                if key in metadata
            }
        if name != "ecom_sales":
            return {}
        return (
            {name: self.table(name).version().number}
            if self._raw is None
            else self._raw_origin
        )

    def build(self, name: str) -> None:
        """Build one model from the current state of its inputs, replacing its view or table."""
        model = self.models[name]
        df = self._plan(model)
        if model.stored_as == "view":
            df.createOrReplaceTempView(name)
            return
        # Models at order-line grain preserve the input row order, which can avoid a shuffle.
        with (
            limit_task_size(df)
            if model.ranged_by or model.same_rows_as
            else limit_aggregation_task_size(df)
        ):
            if model.ranged_by:
                df = kept_in_ranges(df, model.ranged_by, df.count())
            self.store(name, df, self._origin_of_inputs(model))

    def store(self, name: str, df: DataFrame, metadata: dict | None = None) -> None:
        """Overwrite a model's table with ``df``, sorted and validated as the model declares."""
        model = self.models[name]
        df = sort_within_files(df, model.sorted_by)
        validate = (
            partial(self._require_same_rows, model) if model.same_rows_as else None
        )
        self.table(name).replace(df, metadata, validate)

    def sizes(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each named raw table or model."""
        return count_rows_by_name(self.spark, {name: self[name] for name in names})

    def register_views(self) -> None:
        """Register every existing table and model as a temp view in this session."""
        readers = {name: table.read for name, table in self._stored_tables().items()}
        readers |= {
            name: partial(self.__getitem__, name)
            for name in (*RAW_TABLES, *self.models)
        }
        for name, read in readers.items():
            with suppress(MissingTableError):
                read().createOrReplaceTempView(name)

    def superseded(self, keep_versions: int = 2) -> list[str]:
        """List the directories and files referenced only by older versions. Nothing is deleted."""
        tables = self._stored_tables().values()
        return [path for table in tables for path in table.superseded(keep_versions)]

    def _stored_tables(self) -> dict[str, Table]:
        layer_by_table = {
            name: layer for layer in LAYERS for name in (self.root / layer).names()
        }
        return {name: self.table(name, layer) for name, layer in layer_by_table.items()}

    def _origin_of_inputs(self, model: Model) -> dict:
        return {
            key: value
            for name in model.inputs
            for key, value in self.origin(name).items()
        }

    def _plan(self, model: Model) -> DataFrame:
        return model.build(*(self[name] for name in model.inputs))

    def _require_same_rows(self, model: Model, written_df: DataFrame) -> None:
        dfs = {model.name: written_df, model.same_rows_as: self[model.same_rows_as]}
        counts = count_rows_by_name(self.spark, dfs)
        if len(set(counts.values())) > 1:
            raise RowCountError(
                f"row counts differ, perhaps through a repeated key: {counts}"
            )


def create_scratch_warehouse(
    spark: SparkSession, as_of: date = SNAPSHOT_DAY, raw: Tables | None = None
) -> Warehouse:
    """Create an empty warehouse in shared scratch storage, to run a job without a real target."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path, as_of, raw)

"""Export the star schema for BI tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.models.catalog import MARTS
from tillhouse.session import map_concurrently, get_parquet_codec
from tillhouse.sources.files import FORMAT_OPTIONS
from tillhouse.sources.schemas import Tables
from tillhouse.storage.folder import Folder, RecordLog
from tillhouse.storage.table import MissingTableError

SELF_DESCRIBING_FORMATS = ("parquet", "orc")


class MartExport:
    """Exports only the two fact tables and four dimensions, each to ``<target>/<mart>``.

    The paths are stable across runs, so BI tools need no other configuration. Each export is first
    staged in full under ``archive``, which defaults to ``<target>-editions`` on the same file
    system. Each mart is then swapped with its previous directory, which is retained in the
    archive.
    """

    def __init__(self, spark: SparkSession, target: str, archive: str | None = None):
        self.spark = spark
        self._target = Folder(spark, target)
        self._archive = Folder(spark, archive or f"{self._target.path}-editions")
        self._editions = RecordLog(self._archive / "_records")

    def replace(self, marts: Tables, file_format: str = "parquet") -> None:
        """Export the marts. A failure during the write leaves the previous export intact."""
        version = self._editions.last_number() + 1
        existing_marts = set(MARTS) & set(self._target.names())
        if existing_marts and version == 1:
            raise FileExistsError(
                f"no export made {sorted(existing_marts)} in {self._target.path}"
            )
        version_dir = self._archive / f"edition-{version:08d}-{uuid.uuid4().hex[:8]}"
        tables = {name: marts[name] for name in MARTS}

        def write_mart(name: str) -> None:
            writer = tables[name].write.options(**FORMAT_OPTIONS[file_format])
            if file_format == "parquet":
                writer = writer.option("compression", get_parquet_codec(self.spark))
            writer.save((version_dir / name).path, file_format)

        map_concurrently(self.spark, write_mart, tables)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._editions.write(version, {"format": file_format, "schemas": schemas})
        for name in MARTS:
            if name in existing_marts:
                (self._target / name).move_to(version_dir / "earlier" / name)
            (version_dir / name).move_to(self._target / name)

    def publish(self, database: str) -> None:
        """Register a catalog view over each exported mart for SQL clients."""
        manifest = self._current()
        if manifest["format"] not in SELF_DESCRIBING_FORMATS:
            raise ValueError(
                f"a view needs an export in one of {SELF_DESCRIBING_FORMATS}"
            )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        for name, path in self.folders().items():
            view = f"{_quote_identifier(database)}.{name}"
            relation = f"{manifest['format']}.{_quote_identifier(path)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {relation}")

    def folders(self) -> dict[str, str]:
        """Return the export path of each mart."""
        return {name: (self._target / name).path for name in MARTS}

    def read(self) -> dict[str, DataFrame]:
        """Read the exported marts. Text formats use the schemas saved in the export manifest."""
        manifest = self._current()
        file_format = manifest["format"]

        def read_mart(name: str, path: str) -> DataFrame:
            multiline = file_format == "csv"
            reader = self.spark.read.options(
                **FORMAT_OPTIONS[file_format], multiLine=multiline
            )
            if file_format not in SELF_DESCRIBING_FORMATS:
                reader = reader.schema(StructType.fromJson(manifest["schemas"][name]))
            return reader.load(path, file_format)

        return {name: read_mart(name, path) for name, path in self.folders().items()}

    def _current(self) -> dict:
        version = self._editions.last_number()
        if not version:
            raise MissingTableError(f"nothing has been exported to {self._target.path}")
        return self._editions.read(version)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

"""Reader for file-based source tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.columns import resolve_read_schema
from tillhouse.sources.schemas import SCHEMAS

# Per-format options that preserve nulls, empty strings, whitespace and quotes. They apply to both
# reads and writes. Reading line breaks in CSV values also requires ``multiLine``.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "ignoreNullFields": "false"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Product names are the only free text in the source.
MULTILINE_TABLES = ("ecom_product",)


class FileSource:
    """Reads a folder with one file or subfolder per table, named ``<table>.<format>``.

    All files in an extract must share a schema, which is resolved by ``resolve_read_schema``.
    ``file_names`` maps a table to the name of its extract where the two differ. Only the CSV files
    of the ``multiline`` tables may have line breaks in values, because multiline files are not
    splittable across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        file_names: Mapping[str, str] | None = None,
        multiline: Collection[str] = MULTILINE_TABLES,
        allow_missing: bool = False,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.file_format = file_format
        self.file_names = dict(file_names or {})
        self.multiline = multiline
        self.allow_missing = allow_missing

    def __getitem__(self, name: str) -> DataFrame:
        declared_schema = SCHEMAS[name]
        df = self._read(name, declared_schema)
        files = df.inputFiles()
        if not files or self._footer_names(files[0]) == declared_schema.names:
            return df
        source_schema = self._read(name).schema or declared_schema
        read_schema = resolve_read_schema(name, source_schema, self.allow_missing)
        fields_in_file_order = sorted(
            read_schema, key=lambda field: _get_column_index(field.name, source_schema)
        )
        return self._read(name, StructType(fields_in_file_order)).to(read_schema)

    def _read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = f"{self.location}/{self.file_names.get(name, name)}.{self.file_format}"
        multiline = self.file_format == "csv" and name in self.multiline
        reader = self.spark.read.options(
            **FORMAT_OPTIONS[self.file_format], multiLine=multiline
        )
        return reader.load(path, self.file_format, schema)

    def _footer_names(self, file_uri: str) -> list[str] | None:
        """Read column names from a Parquet footer, avoiding a Spark schema inference job."""
        if self.file_format != "parquet":
            return None
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        path = getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(file_uri)
        )
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        fields = (
            reader.readFooter(hadoop_conf, path)
            .getFileMetaData()
            .getSchema()
            .getFields()
        )
        return [field.getName() for field in fields.toArray()]


def _get_column_index(name: str, schema: StructType) -> int:
    return [column.lower() for column in schema.names].index(name.lower())

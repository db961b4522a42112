"""One lake: its control tables, registry, queue messages, targets and
landing listing, read from a folder of Parquet tables.

Table names: ``entity_spec`` and ``column_spec`` (control), ``file_messages``
(queue deliveries), ``file_registry`` (files in flight), ``landed_files``
(landing folder with contents, as Spark's binaryFile source gives it) and
``<table_nm>_history`` for existing type 2 targets.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.preprocess import restage_hidden
from lakeload.operators.routing import route_files
from lakeload.session import configure, work_dir
from lakeload.sources.control import TableSpec, load_specs
from lakeload.sources.delimited import read_delimited

# Default instant for loads whose caller gives none: the end of the
# landing span of the sample lake.
DEFAULT_LOAD_TS = "2026-06-01 00:00:00"
DEFAULT_JOB_ID = "run-0001"
# URI under which the lake's object keys land: a landed file's object key
# is its path after this root.
LAKE_ROOT = "file:/lake/"


class Lake:
    """``entity`` and ``attribute`` are the control tables, where they aren't
    the stored ones: a database's, or a corrected copy."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        landing: DataFrame | None = None,
        entity: DataFrame | None = None,
        attribute: DataFrame | None = None,
    ):
        configure(spark)
        self.spark = spark
        self.dir = tables_dir.rstrip("/")
        self._landing = landing
        self._control = {"entity_spec": entity, "column_spec": attribute}
        self._rows: dict[tuple[int, bool], DataFrame] = {}
        self._restaged: dict[int, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.dir}/{name}.parquet")

    @cached_property
    def messages(self) -> DataFrame:
        """Queue deliveries."""
        return self.table("file_messages")

    def _control_table(self, name: str) -> DataFrame:
        given = self._control[name]
        return given if given is not None else self.table(name)

    @cached_property
    def entity(self) -> DataFrame:
        return self._control_table("entity_spec")

    @cached_property
    def attribute(self) -> DataFrame:
        return self._control_table("column_spec")

    @cached_property
    def specs(self) -> dict[int, TableSpec]:
        return load_specs(self.entity, self.attribute)

    def spec(self, table_id: int) -> TableSpec:
        return self.specs[table_id]

    def spec_by_name(self, table_nm: str) -> TableSpec:
        for s in self.specs.values():
            if s.table_nm == table_nm:
                return s
        raise KeyError(table_nm)

    @property
    def landing(self) -> DataFrame:
        """Listing of landed files: path, modification_time, length and
        location (where to read)."""
        if self._landing is not None:
            return self._landing
        listed = self.table("landed_files").select("path", "modification_time", "length")
        return listed.withColumn("location", F.col("path"))

    @cached_property
    def contents(self) -> DataFrame:
        """Landed files with their bytes."""
        return self.table("landed_files")

    @cached_property
    def routed(self) -> DataFrame:
        return route_files(self.landing, self.entity)

    def files_for(self, table_id: int) -> DataFrame:
        """Landed files routed to ``table_id``; a hidden name is read from a
        staged copy, since Spark's file sources skip it."""
        files = self.routed.where(F.col("table_id") == table_id).drop(
            "file_name", "table_id", "table_nm", "preproc", "n_matches"
        )
        if table_id not in self._restaged:
            self._restaged[table_id] = restage_hidden(files, self.work("copies")).persist()
        return self._restaged[table_id]

    def rows(self, table_id: int, keep_corrupt: bool = False) -> DataFrame:
        """All rows of the files routed to ``table_id`` (cached per lake)."""
        key = (table_id, keep_corrupt)
        if key not in self._rows:
            rows = read_delimited(self.files_for(table_id), self.spec(table_id), keep_corrupt=keep_corrupt)
            self._rows[key] = rows.persist()
        return self._rows[key]

    def work(self, name: str) -> str:
        return work_dir(self.spark, name)

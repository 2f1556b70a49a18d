"""Tables with atomic, manifest-based commits.

Spark's overwrite mode clears the directory before writing, so a failed job loses the data and
readers may see partial results. Here each write is staged in a new subdirectory, a *load*, and
becomes visible when a manifest referencing it is committed:

    accelerometer_trusted/
        load=w3f9c.../part-00000.json
        _manifests/0000000001.json      the active directories, their format and schema, and notes

Job metadata (`notes`), such as read offsets, is committed atomically with the data, which makes
reruns safe. Each table supports only one writer at a time.

Superseded loads remain until `clear_out`, after which the directory can be read without the manifest.
Cleanup never deletes data from earlier runs: those loads are archived in `_replaced`, next to the table.

JSON repeats the field names in every row, so all but small JSON loads are gzipped (`part-00000.json.gz`).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake.operators.columns import hashable_columns, literal_rows, quoted
from stridelake.operators.joins import sample_for_skew
from stridelake.operators.sizes import estimate_input_bytes
from stridelake.sources.catalog import update_table_location
from stridelake.sources.files import Folder, Journal

# The "w" prevents Spark's partition discovery from inferring a load ID as a number.
_LOAD_PREFIX = "load=w"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TARGET_FILE_BYTES = 64 * 2**20
MAX_LOADS = 16
# JSON is written uncompressed when the estimated input size is at most this many bytes.
PLAIN_JSON_INPUT_BYTES = 2**20
# Gzip files are not splittable, so cap the number of rows per file.
ROWS_PER_GZIP_FILE = 250_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class StagedLoad:
    """Data that has been written but is not yet visible to readers."""

    folders: list[str]
    schema: StructType


class Table:
    """A table at `path`. New rows are written in `file_format`, optionally partitioned by `partition_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.partition_by = partition_by
        self._folder = Folder(spark, self.path)
        self._manifests = Journal(spark, f"{self.path}/_manifests")
        self._registrations = Journal(spark, f"{self.path}/_registrations")

    def version(self) -> int:
        """Return the current table version, or 0 before the first commit."""
        return self._manifests.latest()[0]

    def exists(self) -> bool:
        return self.version() > 0

    def manifest(self) -> dict:
        version, manifest = self._manifests.latest()
        if not version:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return manifest

    def notes(self) -> dict:
        """Return the job metadata of the current version, or an empty dict before the first commit."""
        return self._manifests.latest()[1].get("notes", {})

    def register(self, qualified_name: str) -> None:
        """Register a catalog table so that its location is updated on every subsequent commit."""
        version, entry = self._registrations.latest()
        if qualified_name not in (names := entry.get("names", [])):
            self._registrations.add(version + 1, {"names": [*names, qualified_name]})

    def read(self) -> DataFrame:
        """Read the current snapshot. The stored schema keeps empty tables and all-null columns readable."""
        manifest = self.manifest()
        return self._scan(
            StagedLoad(manifest["folders"], StructType.fromJson(manifest["schema"])),
            manifest["format"],
        )

    def read_sample(self) -> DataFrame:
        """Sample the table with `sample_for_skew`. For unpartitioned JSON, only the sampled lines are parsed."""
        manifest = self.manifest()
        if manifest["format"] != "json" or manifest["partition_by"]:
            return sample_for_skew(self.read())
        lines_df = sample_for_skew(
            self.spark.read.text(
                [f"{self.path}/{folder}" for folder in manifest["folders"]]
            )
        )
        return lines_df.select(
            F.from_json("value", StructType.fromJson(manifest["schema"])).alias("row")
        ).select("row.*")

    def count(self) -> int:
        """Return the current row count. For unpartitioned JSON, lines are counted without parsing."""
        manifest = self.manifest()
        if manifest["format"] != "json" or manifest["partition_by"]:
            return self.read().count()
        return self.spark.read.text(
            [f"{self.path}/{folder}" for folder in manifest["folders"]]
        ).count()

    def read_load(self, load: StagedLoad) -> DataFrame:
        return self._scan(load, self.file_format)

    def _scan(self, load: StagedLoad, file_format: str) -> DataFrame:
        if not load.folders:
            return self.spark.range(0).select(
                [F.lit(None).cast(f.dataType).alias(f.name) for f in load.schema]
            )
        reader = (
            self.spark.read.format(file_format)
            .schema(load.schema)
            .option("basePath", self.path)
        )
        df = reader.load([f"{self.path}/{folder}" for folder in load.folders])
        return df.select([quoted(name) for name in load.schema.names])

    def write_load(self, rows: DataFrame, file_per_task: bool = False) -> StagedLoad:
        name = self._folder.new_name(_LOAD_PREFIX)
        writer = rows.write.format(self.file_format).option("ignoreNullFields", "false")
        if (
            self.file_format == "json"
            and estimate_input_bytes(rows) > PLAIN_JSON_INPUT_BYTES
        ):
            writer = writer.options(
                **_GZIP_OPTIONS,
                maxRecordsPerFile=0 if file_per_task else ROWS_PER_GZIP_FILE,
            )
        writer.save(f"{self.path}/{name}", partitionBy=self.partition_by)
        if not self.partition_by:
            return StagedLoad([name], rows.schema)
        return StagedLoad(self._partitions_of(name), rows.schema)

    def _partitions_of(self, load_name: str) -> list[str]:
        return [
            f"{load_name}/{name}"
            for name in self._folder.names(load_name)
            if "=" in name
        ]

    def publish(self, load: StagedLoad, **notes) -> None:
        """Commit a staged load, replacing the table's entire contents."""
        self._add_manifest(self.version() + 1, load, notes)

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the table and return the written data. `rows` may be derived from this same table."""
        load = self.write_load(rows)
        self.publish(load, **notes)
        return self.read_load(load)

    def append(self, rows: DataFrame, **notes) -> StagedLoad:
        """Append rows without rewriting existing files."""
        return self._amend(rows, lambda folder: True, notes)

    def replace_partitions(
        self, rows: DataFrame, partition_values: Iterable, **notes
    ) -> None:
        """Overwrite the given partitions with `rows`. Values must be numbers, dates or strings needing no escaping."""
        replaced = {f"{self.partition_by}={value}" for value in partition_values}
        self._amend(rows, lambda folder: folder.split("/")[-1] not in replaced, notes)

    def _folders_by_partition(self) -> dict[str | None, list[str]]:
        """Group active directories by partition value string, oldest first. Unpartitioned tables use the key None."""
        grouped = defaultdict(list)
        for folder in self.manifest()["folders"]:
            value = folder.partition("/")[2].partition("=")[2]
            grouped[None if value in ("", _NULL_PARTITION) else value].append(folder)
        return grouped

    def file_sizes(self) -> dict[str | None, list[int]]:
        """Return the sizes in bytes of the active data files in each partition."""
        return {
            value: [
                size
                for folder in folders
                for size in self._folder.data_file_sizes(folder)
            ]
            for value, folders in self._folders_by_partition().items()
        }

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact only the partitions that have more files than the target file size requires."""
        # Merged files compress better, so another pass may reduce the file count further.
        while file_counts := {
            value: 1 + sum(sizes) // target_file_bytes
            for value, sizes in self.file_sizes().items()
            if len(sizes) > 1 + sum(sizes) // target_file_bytes
        }:
            folders = self._folders_by_partition()
            self._rewrite(
                [name for value in file_counts for name in folders[value]],
                partial(self._dealt, file_counts),
            )
        self.clear_out()

    def _dealt(
        self, file_counts: Mapping[str | None, int], rows: DataFrame
    ) -> DataFrame:
        """Repartition `rows` so that each table partition has no more writer tasks than its target file count."""
        if not self.partition_by:
            return rows.repartition(file_counts[None])
        file_counts_df = literal_rows(
            self.spark, list(file_counts.items()), "_value string, _files int"
        )
        joined_df = rows.join(
            F.broadcast(file_counts_df),
            F.col(self.partition_by).cast("string").eqNullSafe(F.col("_value")),
        )
        bucket = F.pmod(
            F.xxhash64(*map(quoted, hashable_columns(rows))), F.col("_files")
        )
        return joined_df.repartition(
            sum(file_counts.values()), self.partition_by, bucket
        ).drop("_value", "_files")

    def merge_small_loads(
        self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the newest loads into one, applying `combine`, in partitions with more than `MAX_LOADS` loads.

        An older load is included only if it is no larger than all newer loads combined. Each row is therefore
        rewritten a logarithmic number of times, however long a stream keeps appending.
        """
        folders_to_merge = []
        for folders in self._folders_by_partition().values():
            if len(folders) > MAX_LOADS:
                sizes = [
                    sum(self._folder.data_file_sizes(folder)) for folder in folders
                ]
                folders_to_merge += folders[
                    next(
                        (
                            i
                            for i, size in enumerate(sizes[:-1])
                            if size <= sum(sizes[i + 1 :])
                        ),
                        -2,
                    ) :
                ]
        if folders_to_merge:
            # Loads superseded by the previous merge were retained until now for in-flight readers.
            self.discard_own_unused()
            self._rewrite(
                folders_to_merge,
                lambda rows: combine(rows).hint(
                    "rebalance", *filter(None, [self.partition_by])
                ),
            )

    def _rewrite(
        self, folders: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        df = self.read_load(
            StagedLoad(folders, StructType.fromJson(self.manifest()["schema"]))
        )
        replaced = set(folders)
        self._amend(
            transform(df), lambda folder: folder not in replaced, {}, file_per_task=True
        )

    def _amend(
        self,
        rows: DataFrame,
        should_keep: Callable[[str], bool],
        notes: dict,
        file_per_task: bool = False,
    ) -> StagedLoad:
        version, manifest = self._manifests.latest()
        if version:
            stored_layout = (
                manifest["format"],
                manifest["partition_by"],
                StructType.fromJson(manifest["schema"]).simpleString(),
            )
            new_layout = self.file_format, self.partition_by, rows.schema.simpleString()
            if new_layout != stored_layout:
                raise ValueError(
                    f"{self.path} is stored as {stored_layout}, but the new rows come as {new_layout}"
                )
        load = self.write_load(rows, file_per_task)
        folders = [*filter(should_keep, manifest.get("folders", [])), *load.folders]
        self._add_manifest(
            version + 1,
            StagedLoad(folders, load.schema),
            manifest.get("notes", {}) | notes,
        )
        return load

    def _add_manifest(self, version: int, content: StagedLoad, notes: dict) -> None:
        manifest = {
            "format": self.file_format,
            "partition_by": self.partition_by,
            "schema": content.schema.jsonValue(),
            "folders": content.folders,
            "notes": notes,
        }
        self._manifests.add(version, manifest)
        for name in self._registrations.latest()[1].get("names", []):
            update_table_location(name, self)

    def _unused(self) -> list[str]:
        active_folders = set(self._manifests.latest()[1].get("folders", []))
        active_loads = {folder.split("/")[0] for folder in active_folders}
        unused = []
        for name in self._folder.names():
            if name.startswith(_LOAD_PREFIX) and name not in active_folders:
                candidates = (
                    self._partitions_of(name) if name in active_loads else [name]
                )
                unused += [
                    candidate
                    for candidate in candidates
                    if candidate not in active_folders
                ]
        return unused

    def _archive(self) -> Folder:
        parent, _, name = self._folder.full_path().rpartition("/")
        return Folder(self.spark, f"{parent}/_replaced/{name}")

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted loads, in the table directory or its archive."""
        archive = self._archive()
        archived_paths = [f"{archive.path}/{name}" for name in archive.names()]
        return [f"{self.path}/{name}" for name in self._unused()] + archived_paths

    def discard_own_unused(self) -> None:
        """Delete unreferenced directories written by this instance. Those from other runs are never deleted."""
        for folder in self._unused():
            self._folder.remove_own(folder)

    def clear_out(self) -> None:
        """Delete or archive all unreferenced directories. In-flight reads of superseded data will fail."""
        self.discard_own_unused()
        for folder in self._unused():
            self._folder.move(
                folder, f"{self._archive().path}/{folder.replace('/', '-')}"
            )

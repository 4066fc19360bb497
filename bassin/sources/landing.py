"""The landing folder: one current snapshot per source and zone, and dated archives of earlier ones.

    raw/<source>/current/<source>_<zone>.json/<run date>-<part>.json
    raw/<source>/archive/<source>_<zone>_<label>.json/...

A snapshot is a folder of size-limited JSON array files, so a large zone can be written and read
in parallel. Part file names include the run date, which ingestion uses as the snapshot date.
Executors write each snapshot to a staging directory and then move it into place.
"""

import json
from collections.abc import Callable
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    json_array_length,
    lit,
    regexp_extract,
    size,
    url_decode,
    when,
    zeroifnull,
)

from bassin.datasets import per_source
from bassin.functions.periods import period_label
from bassin.sources.paging import RUN_KEY, ZONE_KEY
from bassin.storage.filesystem import is_folder, qualify_location
from bassin.storage.folder import Folder
from bassin.storage.scratch import checkpoint, scratch_folder
from bassin.storage.table import Table

# Matches the path suffix of a collected part file and captures its run date.
COLLECTED_PART_PATTERN = r"(?<=\.json)/(\d{4}-\d\d-\d\d)-\d{5,}\.json$"

_RECORD_SEPARATOR = ",\n"
_MANIFEST = "snapshot.manifest"
_MANIFEST_SCHEMA = "source_name string, zone_code string, collected_on date"
_SNAPSHOT_FOLDER_PATTERN = "/(raw/[^/]+/(current|archive)/[^/]+)/[^/]+$"


class Landing:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_location(spark, location)
        self.reports = Table(spark, f"{self.location}/reports")
        self.resume_reports = Table(spark, f"{self.location}/resume_reports")

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Landing":
        """Return the landing folder at `location`, defaulting to a new one under the shared scratch folder."""
        return cls(spark, location or scratch_folder(spark, "landing"))

    def archive_current(self, runs: DataFrame) -> None:
        """Start each zone's first pending run by archiving its current snapshot, if any."""

        def begin_first_pending_run(
            zone: _ZoneFolder, zone_runs: list[dict]
        ) -> list[str]:
            for run in zone_runs:
                if zone.begin(run["run_date"], run["label"]):
                    break
            return ["pending"] * len(zone_runs)

        if is_folder(self.spark, f"{self.location}/raw"):
            self._per_zone(runs, begin_first_pending_run).write.format("noop").mode(
                "append"
            ).save()

    def land(
        self, runs: DataFrame, pages: DataFrame, is_late: bool = False
    ) -> DataFrame:
        """Replay each zone's runs in date order, append them to the reports table, and return the appended rows.

        Each run archives the previous snapshot and, if `is_complete`, lands the `records` of its
        pages. Its `status` is landed, failed, or skipped if it or a later run was already processed.
        With `is_late`, a run lands even after later runs, and goes to the archive if the current snapshot is newer.
        """
        replay = _ZoneFolder.play_late if is_late else _ZoneFolder.play
        root = Folder(self.location)
        root.create("raw")
        with root.workspace() as staging_dir:
            record_counts = checkpoint(self._write_parts(pages, staging_dir))
            runs_with_counts = runs.join(record_counts, list(RUN_KEY), "left").fillna(
                {"record_count": 0}
            )
            report = self._per_zone(
                runs_with_counts,
                lambda zone, zone_runs: [
                    replay(zone, run, staging_dir) for run in zone_runs
                ],
            )
            return self.reports.read([self.reports.append(report)])

    def snapshots(self) -> DataFrame:
        """List current and archived snapshots with their collection date and the record count read from their files."""
        text = col("value")
        is_manifest = col("_metadata.file_name") == _MANIFEST
        # Zone codes are URL-encoded twice: once in the folder name and again in the file path that Spark reports.
        return (
            self.spark.read.text(
                f"{self.location}/raw", wholetext=True, recursiveFileLookup=True
            )
            .select(
                regexp_extract(
                    "_metadata.file_path", _SNAPSHOT_FOLDER_PATTERN, 1
                ).alias("folder"),
                when(is_manifest, text).alias("manifest"),
                json_array_length(text).alias("records"),
            )
            .groupBy("folder")
            .agg(
                from_json(F.max("manifest"), _MANIFEST_SCHEMA).alias("manifest"),
                zeroifnull(F.sum("records")).alias("record_count"),
            )
            .filter("manifest IS NOT NULL AND folder != ''")
            .select(
                url_decode(url_decode("folder")).alias("snapshot_path"),
                "manifest.*",
                "record_count",
            )
        )

    def _write_parts(self, pages: DataFrame, staging_dir: str) -> DataFrame:
        """Write each `part` of each run as a JSON array with one record per line, and return record counts per run."""
        location = self.location

        def write_part(part: pa.Table) -> pa.Table:
            group_key = part.select([*RUN_KEY, "part"]).slice(0, 1)
            source, zone, run_date, part_number = group_key.to_pylist()[0].values()
            records = _RECORD_SEPARATOR.join(
                part.sort_by("page_order")["lines"].to_pylist()
            )
            folder = _ZoneFolder(location, source, zone)
            path = folder.staged_part(staging_dir, run_date, part_number)
            folder.root.write(path, f"[\n{records}\n]\n".encode(), drafts=staging_dir)
            return group_key.select(RUN_KEY).append_column(
                "records", [[sum(part["records"].to_pylist())]]
            )

        lines = array_join("records", _RECORD_SEPARATOR)
        return (
            pages.filter("size(records) > 0")
            .select(
                *RUN_KEY,
                "part",
                "page_order",
                lines.alias("lines"),
                size("records").alias("records"),
            )
            .groupBy(*RUN_KEY, "part")
            .applyInArrow(
                write_part,
                "source_name string, zone_code string, run_date date, records bigint",
            )
            .groupBy(*RUN_KEY)
            .agg(F.sum("records").alias("record_count"))
        )

    def _per_zone(
        self,
        runs: DataFrame,
        process_runs: Callable[["_ZoneFolder", list[dict]], list[str]],
    ) -> DataFrame:
        """Apply `process_runs` per zone and add the `status` it returns for each run. A zone has at most one run per day."""
        location = self.location

        def process_zone(zone_runs: pa.Table) -> pa.Table:
            sorted_runs = zone_runs.sort_by("run_date")
            rows = sorted_runs.to_pylist()
            statuses = process_runs(
                _ZoneFolder(location, rows[0]["source_name"], rows[0]["zone_code"]),
                rows,
            )
            return sorted_runs.drop_columns("label").append_column("status", [statuses])

        return (
            runs.withColumn(
                "label",
                per_source(lambda dataset: period_label("run_date", dataset.frequency)),
            )
            .repartition(self.spark.sparkContext.defaultParallelism, *ZONE_KEY)
            .groupBy(*ZONE_KEY)
            .applyInArrow(process_zone, runs.withColumn("status", lit("")).schema)
        )


class _ZoneFolder:
    """Manages the snapshots of one source and zone. Operations are idempotent, so task retries and reruns are safe."""

    def __init__(self, location: str, source: str, zone: str):
        self.root = Folder(location)
        self.source = source
        self.zone = zone
        self.name = f"{source}_{quote(zone, safe='')}"
        self.current = f"raw/{source}/current/{self.name}.json"
        self.last_run = f"last_runs/{self.name}"

    def staged(self, staging_dir: str, run_date: date) -> str:
        return f"{staging_dir}/{self.name}_{run_date}"

    def staged_part(self, staging_dir: str, run_date: date, part_number: int) -> str:
        return f"{self.staged(staging_dir, run_date)}/{run_date}-{part_number:05d}.json"

    def begin(self, run_date: date, label: str) -> bool:
        """Start a run by archiving the current snapshot. Return False if it already landed or a later run has started."""
        if self._collected_on(self.current) == str(run_date) or (
            self.root.read(self.last_run) or ""
        ) > str(run_date):
            return False
        self._make_room(run_date, label)
        return True

    def play(self, run: dict, staging_dir: str) -> str:
        is_started = self.begin(run["run_date"], run["label"])
        if not run["is_complete"]:
            return "failed"
        if is_started:
            self._put(run, staging_dir, self.current)
        return "landed" if is_started else "skipped"

    def play_late(self, run: dict, staging_dir: str) -> str:
        """Land a late-arriving run. A marker file records that it landed, even if later runs move its snapshot."""
        run_date = str(run["run_date"])
        snapshot_date = self._collected_on(self.current) or ""
        marker_path = f"resumed/{self.name}_{run_date}"
        archive_path = f"raw/{self.source}/archive/{self.name}_{run_date}.json"
        if not run["is_complete"]:
            return "failed"
        if self.root.read(marker_path):
            return "skipped"
        if run_date not in (snapshot_date, self._collected_on(archive_path)):
            if snapshot_date < run_date:
                self._make_room(run["run_date"], run["label"])
            self._put(
                run,
                staging_dir,
                self.current if snapshot_date < run_date else archive_path,
            )
        self.root.write(marker_path, run_date.encode())
        return "landed"

    def _make_room(self, run_date: date, label: str) -> None:
        self.root.write(
            self.last_run,
            max(str(run_date), self.root.read(self.last_run) or "").encode(),
        )
        if self._collected_on(self.current):
            archive_path = f"raw/{self.source}/archive/{self.name}_{label}.json"
            if superseded_date := self._collected_on(archive_path):
                self.root.move(
                    archive_path, f"superseded/{self.name}_{superseded_date}.json"
                )
            self.root.move(self.current, archive_path)

    def _put(self, run: dict, staging_dir: str, snapshot_path: str) -> None:
        """Publish a staged snapshot. A run with no records writes an empty part so it still replaces earlier records."""
        run_date = run["run_date"]
        if not run["record_count"]:
            self.root.write(self.staged_part(staging_dir, run_date, 0), b"[]\n")
        manifest = {
            "source_name": self.source,
            "zone_code": self.zone,
            "collected_on": str(run_date),
        }
        self.root.write(
            f"{self.staged(staging_dir, run_date)}/{_MANIFEST}",
            json.dumps(manifest).encode(),
        )
        self.root.move(self.staged(staging_dir, run_date), snapshot_path)

    def _collected_on(self, snapshot_path: str) -> str | None:
        manifest = self.root.read(f"{snapshot_path}/{_MANIFEST}")
        return json.loads(manifest)["collected_on"] if manifest else None

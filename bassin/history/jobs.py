"""Jobs that compare, compact and merge successive snapshots. Merged tables persist in `warehouse` between runs."""

from pyspark.sql import DataFrame, SparkSession

from bassin.datasets import BENEFITS, MONTHLY_DATASETS, OFFERS, Dataset
from bassin.history import corrections, evolution, revisions, territories
from bassin.ingestion.files import ParsedFiles, get_file_outcomes, is_eligible
from bassin.ingestion.landed import FileTable
from bassin.models.lineage import MODELS
from bassin.models.on_demand import Models
from bassin.operators.frames import create_small_dataframe, union_all
from bassin.operators.parallelism import (
    with_bounded_partitions,
    materialize_bounded,
    run_concurrently,
)
from bassin.sources.snapshots import (
    previous_snapshot,
    resolve_raw_folder,
    make_record_reader,
)
from bassin.sources.tables import for_each_source, read_raw
from bassin.storage.scratch import materialize
from bassin.storage.warehouse import HISTORY, MARTS, QUALITY, Warehouse


def raw_compaction(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write deduplicated raw records with a summary of the snapshots they appear in. The raw tables are not modified."""
    target = Warehouse.at(spark, warehouse)

    def compact_dataset(dataset: Dataset) -> DataFrame:
        raw_df = read_raw(spark, data_dir, dataset)
        compacted_df = with_bounded_partitions(
            revisions.deduplicate_raw_records(raw_df), raw_df.count()
        )
        return target.replace(HISTORY, f"{dataset.name}_compacted", compacted_df).drop(
            "raw_data"
        )

    return for_each_source(spark, compact_dataset)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offer counts added, removed or revised in the latest snapshot."""
    raw_df = read_raw(spark, data_dir, OFFERS)
    return materialize_bounded(
        revisions.diff_latest_offer_snapshots(raw_df), raw_df.count()
    )


def offers_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert offer snapshots, oldest first, into a table of the latest offer count per key.

    Each merge is committed separately. Later runs merge only snapshots that are new or have late-arriving records.
    """
    target = Warehouse.at(spark, warehouse)
    raw_df = read_raw(spark, data_dir, OFFERS)
    offers_table = target.table(HISTORY, "offer_cells", revisions.MERGED_OFFERS_SCHEMA)
    merge_log = target.table(HISTORY, "offer_merges", revisions.SNAPSHOT_EXTENT_SCHEMA)
    for extent in sorted(
        revisions.get_snapshot_extents(raw_df).subtract(merge_log.read()).collect()
    ):
        offers_table.replace(
            revisions.upsert_offers(offers_table.read(), raw_df, extent.snapshot_date)
        )
        merge_log.append(
            create_small_dataframe(spark, [extent], revisions.SNAPSHOT_EXTENT_SCHEMA)
        )
    return offers_table.read().drop("figures")


def merge_landed_benefits(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert landed benefit files into the monthly benefits table, and record any rejected files."""
    target = Warehouse.at(spark, warehouse)
    benefits_table = target.table(HISTORY, "monthly_benefits")
    file_table = FileTable(spark, data_dir)
    versions_df = (
        file_table.versions()
        .filter("file_path LIKE 'raw/benefits/%'")
        .filter(is_eligible())
    )

    def get_or_create_benefits() -> DataFrame:
        if not benefits_table.exists():
            benefits_table.replace(
                corrections.get_latest_staged_records(
                    Models.over(spark, data_dir).stg_benefits
                )
            )
        return benefits_table.read()

    existing_df, parsed_df = run_concurrently(
        spark,
        get_or_create_benefits,
        lambda: ParsedFiles.of(file_table.open(versions_df)).pieces,
    )
    rejected_df = (
        get_file_outcomes(parsed_df)
        .filter("outcome = 'rejected'")
        .select("file_id", "file_path", "landed_at")
    )
    target.replace(QUALITY, "rejected_benefit_files", rejected_df.hint("rebalance"))
    return target.replace(
        HISTORY,
        "monthly_benefits",
        corrections.upsert_corrections(existing_df, parsed_df),
    ).select(
        "code_departement",
        "annee_mois",
        "nb_alloc",
        "nb_indemnises",
        "depense",
        "origin.file_id",
        "merge_action",
    )


def incremental_evolution_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally refresh the evolution mart from the current snapshots, and publish only the changed rows.

    If the mart does not exist yet, it is initialized from the previous monthly snapshots.
    """
    target = Warehouse.at(spark, warehouse)
    mart = MODELS["mart_monthly_evolution"]
    read_records = make_record_reader(spark, data_dir)

    def read_previous_records(dataset: Dataset) -> DataFrame:
        if dataset in MONTHLY_DATASETS:
            return previous_snapshot(
                read_raw(spark, resolve_raw_folder(spark, data_dir), dataset)
            )
        return read_records(dataset)

    def get_or_create_mart() -> DataFrame:
        table = target.table(mart.layer, mart.name)
        return (
            table.read()
            if table.exists()
            else mart.store(target, Models(read_previous_records)[mart.name])
        )

    existing_df, series_df = run_concurrently(
        spark,
        get_or_create_mart,
        lambda: materialize(Models(read_records).monthly_series),
    )
    changes_df = target.replace(
        MARTS,
        f"{mart.name}_changes",
        evolution.compute_changeset(existing_df, series_df),
    )
    if not changes_df.isEmpty():
        mart.amend(target, changes_df, evolution.KEY_COLUMNS)
    return changes_df.select(
        *evolution.KEY_COLUMNS,
        "change_type",
        "nb_offres_collectees",
        "nb_alloc_mois_precedent",
        "evolution_alloc_pct",
    )


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each snapshot revised the monthly claimant counts, to show when they stabilize."""
    return revisions.compute_claimant_revisions(read_raw(spark, data_dir, BENEFITS))


def territory_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 territory dimension, with a validity period for each name and region."""
    offers_df = Models.over(spark, data_dir).staged(
        OFFERS, "code_departement", "date", "departement", "code_region"
    )
    return Warehouse.at(spark, warehouse).replace(
        MARTS, "dim_territory_history", territories.build_validity_periods(offers_df)
    )


def territory_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that identify the same territory across code changes, renames and missing leading zeros."""
    models = Models.over(spark, data_dir)
    code_names_df = union_all(
        models.staged(dataset, "code_departement", "departement")
        for dataset in (BENEFITS, OFFERS)
    )
    return territories.resolve_territory_identities(code_names_df)

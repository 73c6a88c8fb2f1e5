"""Extract downloaded zip archives into numbered lines, partitioned by month folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    expr,
    format_string,
    isnull,
    lit,
    regexp_replace,
    size,
    try_element_at,
    when,
)

from rxspark.functions import months, paths
from rxspark.operators.ranking import with_previous
from rxspark.runtime import broadcast_if_small, checkpoint, run_concurrently, spread
from rxspark.sources import zips
from rxspark.sources.downloads import (
    FETCH_ORDER,
    content_if_successful,
    filter_by_kind,
    is_fetch_successful,
)
from rxspark.sources.importers import PRESCRIBING
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load

# A monthly archive contains the extract, the address file and the chemical file.
MONTHLY_MEMBER_COUNT = 3


def classify_snapshot_downloads(downloads: DataFrame) -> DataFrame:
    """Classify each organisation zip by whether its CSV 'changed' since the URL's previous valid download.

    The other outcomes are 'unchanged', 'failed', 'corrupt', and 'missing' for a zip without the CSV.
    Only digests are shuffled, never the archive payloads.
    """
    archives = filter_by_kind(downloads, "org_zip").withColumn(
        "found", zips.members(content_if_successful("payload"), snapshot_member_name())
    )
    failure_reason = (
        when(~is_fetch_successful(), "failed")
        .when(isnull("found"), "corrupt")
        .when(size("found") == 0, "missing")
    )
    archives = archives.withColumn("member", try_element_at("found", lit(-1)))
    metadata = checkpoint(
        archives.select(
            "url",
            *FETCH_ORDER,
            failure_reason.alias("outcome"),
            "member.size_bytes",
            "member.sha256",
        )
    )
    with_previous_digest = with_previous(
        metadata.filter("outcome IS NULL"), ["url"], FETCH_ORDER, "sha256"
    )
    valid_downloads = with_previous_digest.withColumn(
        "outcome", expr("if(sha256 = previous, 'unchanged', 'changed')")
    ).drop("previous")
    return valid_downloads.unionByName(metadata.filter("outcome IS NOT NULL")).select(
        "download_id",
        "url",
        months.utc_folder("fetched_at").alias("folder"),
        "outcome",
        "size_bytes",
        "sha256",
    )


def extract_changed_snapshot_lines(
    downloads: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Extract the CSV lines of the downloads that `classify_snapshot_downloads` marked as changed."""
    changed_downloads = broadcast_if_small(
        outcomes.filter("outcome = 'changed'").select("download_id", "folder")
    )
    archives = filter_by_kind(downloads, "org_zip").join(
        changed_downloads, "download_id"
    )
    return zips.unpack_lines(
        archives.select(
            "download_id",
            "url",
            "folder",
            "payload",
            array(snapshot_member_name()).alias("members"),
        )
    )


def validate_monthly_archives(downloads: DataFrame) -> DataFrame:
    """Return each monthly zip's `members` and its `problem`, which is null if it is valid. Payloads are dropped."""
    member_names = zips.members(content_if_successful("payload"), digests=False)["name"]
    failure_reason = (
        when(~is_fetch_successful(), "failed")
        .when(isnull("members"), "unreadable")
        .when(size("members") != MONTHLY_MEMBER_COUNT, "member_count")
    )
    archives = spread(filter_by_kind(downloads, "monthly_zip")).withColumn(
        "members", member_names
    )
    return archives.select(
        "download_id", "url", failure_reason.alias("problem"), "members"
    )


def extract_monthly_lines(
    downloads: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Extract the lines of each valid archive's files, with landing paths in the month folder from its URL."""
    members = broadcast_if_small(
        validation_results.filter("problem IS NULL").select("download_id", "members")
    )
    valid_archives = spread(filter_by_kind(downloads, "monthly_zip")).join(
        members, "download_id"
    )
    lines = zips.unpack_lines(
        valid_archives.select(
            "download_id", paths.folder("url").alias("folder"), "payload", "members"
        )
    )
    path = format_string(
        f"{paths.LANDING_ROOT}{PRESCRIBING}/%s/%s",
        "folder",
        paths.with_upper_suffix("member"),
    )
    return lines.select("download_id", "folder", path.alias("path"), "line_no", "line")


def snapshot_member_name() -> Column:
    """Return the name of the CSV file expected in the zip at `url`."""
    return regexp_replace(paths.file_name("url"), r"\.zip\z", ".csv")


def org_snapshot_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store changed organisation files, partitioned by fetch month, and report unusable downloads."""
    warehouse = Warehouse(spark, output_dir)
    downloads = load(spark, data_dir, "downloads")
    outcomes = checkpoint(classify_snapshot_downloads(downloads))
    run_concurrently(
        spark,
        lambda: warehouse.publish(
            "org_snapshots",
            extract_changed_snapshot_lines(downloads, outcomes),
            ["folder"],
        ),
        lambda: warehouse.report(
            "unusable_org_downloads", outcomes.filter("sha256 IS NULL")
        ),
    )
    return outcomes


def monthly_archive_unpack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the monthly archives that contain exactly three files, normalising file names, and report the rest."""
    warehouse = Warehouse(spark, output_dir)
    downloads = load(spark, data_dir, "downloads")
    validation_results = checkpoint(validate_monthly_archives(downloads))
    lines, _ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "unpacked_lines",
            extract_monthly_lines(downloads, validation_results),
            ["folder"],
        ),
        lambda: warehouse.report(
            "refused_archives", validation_results.filter("problem IS NOT NULL")
        ),
    )
    return lines.drop("folder")

"""Plan downloads from stored pages of the publisher's catalogue."""

from collections.abc import Callable
from datetime import date
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, lit, regexp_extract

from rxspark.functions import months, paths
from rxspark.functions.rows import explode_rows
from rxspark.operators.newest import get_latest_records
from rxspark.runtime import broadcast_if_small
from rxspark.sources.downloads import FETCH_ORDER, filter_by_kind, is_fetch_successful
from rxspark.sources.importers import LIST_SIZES, PRESCRIBING
from rxspark.sources.pages import scrape_fields, get_text
from rxspark.sources.tables import load

# CSS classes of the catalogue's search results, and the substring that identifies the list-size link.
RESULT_CLASS = "HSCICProducts"
TOP_RESULT_CLASS = "item HSCICProducts first"
LIST_SIZE_LINK = "gp-reg-pat-prac-quin-age"

CATALOGUE_URL = "https://catalogue.example/"
LIST_SIZE_FILE = "patient_list_size_new.csv"


def extract_list_size_links(
    downloads: DataFrame, catalogue_url: str = CATALOGUE_URL
) -> DataFrame:
    """Return the first publication of each list-size search, with its file URL and target landing path.

    Missing or unparseable values are null, as are any columns derived from them.
    """
    search_results = _parse_first_results(
        downloads, "patients", lambda classes: RESULT_CLASS in classes
    )
    product_pages = filter_by_kind(downloads, "product_page").filter(
        is_fetch_successful()
    )
    products = product_pages.select(
        paths.query_parameter("url", "productid").alias("product_id"),
        scrape_fields("body", ["href"], _find_list_size_link)["href"].alias("file"),
        *FETCH_ORDER,
    )
    source_folder = f"{paths.LANDING_ROOT}{LIST_SIZES}/"
    target_path = concat(
        lit(source_folder),
        months.format_month_folder("month"),
        lit(f"/{LIST_SIZE_FILE}"),
    )
    return (
        search_results.withColumn(
            "product_id", paths.query_parameter("href", "productid")
        )
        .join(
            get_latest_records(products, ["product_id"], FETCH_ORDER).drop(
                *FETCH_ORDER
            ),
            "product_id",
            "left",
        )
        .withColumns(
            {"file_url": concat(lit(catalogue_url), "file"), "target_path": target_path}
        )
        .select(
            "download_id", "title", "month", "product_id", "file_url", "target_path"
        )
    )


def plan_months_to_fetch(
    downloads: DataFrame, stored_files: DataFrame, start: date = months.FIRST_MONTH
) -> DataFrame:
    """List the months to fetch for each extract search, and flag those that have already `landed`.

    The `mode` 'all' runs from `start` to the latest published month, 'latest' is that month only,
    and 'sample' is the three months of a development dataset.
    """
    latest_month = col("latest")
    months_by_mode = {
        "all": months.between(lit(start), latest_month),
        "latest": array(latest_month),
        "sample": months.sample(latest_month),
    }
    requested_months = (
        _parse_first_results(
            downloads, "extracts", lambda classes: classes == TOP_RESULT_CLASS
        )
        .selectExpr("download_id", "month AS latest")
        .dropna()
        .select(
            "download_id",
            explode_rows(
                {"mode": mode, "months": month_array}
                for mode, month_array in months_by_mode.items()
            ),
        )
        .select("download_id", "mode", explode("months").alias("month"))
        .withColumn("folder", months.format_month_folder("month"))
    )
    extract_path_pattern = (
        rf"(?s)^{paths.LANDING_ROOT}{PRESCRIBING}/((\d{{4}})_(\d\d))/.*T\2\3PDPI"
    )
    landed_folders = stored_files.select(
        regexp_extract("path", extract_path_pattern, 1).alias("folder"),
        lit(True).alias("landed"),
    )
    fetch_plan = requested_months.join(
        broadcast_if_small(landed_folders.distinct()), "folder", "left"
    )
    return fetch_plan.select(*requested_months.columns, "landed").fillna(
        False, "landed"
    )


def _parse_first_results(
    downloads: DataFrame, search_term: str, is_result: Callable[[str], bool]
) -> DataFrame:
    """Parse `title`, `href` and `month` from the first result link on each stored search page."""

    def find_first_link(page: Element) -> dict[str, str | None]:
        links = (
            link
            for item in page.iter("li")
            if is_result(item.get("class", ""))
            for link in item.iter("a")
        )
        return next(
            ({"title": get_text(link), "href": link.get("href")} for link in links), {}
        )

    pages = filter_by_kind(downloads, "search_page").filter(
        is_fetch_successful() & col("url").endswith(f"q={search_term}")
    )
    links = pages.select(
        "download_id",
        scrape_fields("body", ["title", "href"], find_first_link).alias("link"),
    )
    return links.select("download_id", "link.*").withColumn(
        "month", months.from_title("title")
    )


def _find_list_size_link(page: Element) -> dict[str, str]:
    hrefs = (link.get("href", "") for link in page.iter("a"))
    return next(({"href": href} for href in hrefs if LIST_SIZE_LINK in href), {})


def list_size_publication_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest list-size publication on each stored search page, with its month and download link."""
    return extract_list_size_links(load(spark, data_dir, "downloads"))


def fetch_month_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prescribing months to fetch, and flag those that have already landed."""
    return plan_months_to_fetch(
        load(spark, data_dir, "downloads"), load(spark, data_dir, "stored_files")
    )

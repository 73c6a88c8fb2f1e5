"""Scrape contact details from the profile pages of a practice directory."""

from collections.abc import Callable, Mapping, Sequence
from itertools import dropwhile
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rxspark.functions import months, paths
from rxspark.runtime import spread
from rxspark.sources import files
from rxspark.sources.downloads import (
    content_if_successful,
    filter_by_kind,
    is_fetch_successful,
)
from rxspark.sources.pages import scrape_fields, get_text
from rxspark.sources.storage import Warehouse, clustered_writer
from rxspark.sources.tables import load

# XPath selectors for profile pages, and the on-page label of each contact field.
MAIN_COLUMN_XPATH = ".//*[@id='ctl00_ctl00_ctl00_PlaceHolderMain_contentColumn1']"
HIDDEN_NOTICE_XPATH = ".//*[@id='aliasbox']/h1[.='Profile Hidden']"
PRACTICE_NAME_XPATH = ".//*[@id='org-title']"
CONTACT_LABELS = {
    "tel": "Tel",
    "fax": "Fax",
    "address": "Address",
    "email": "Email",
    "website": "Website",
}


def classify(downloads: DataFrame) -> DataFrame:
    """Assign each profile download a `page_status`: 'ok', 'hidden', 'error' for any other page, or 'failed'."""
    pages = _scrape_contact_pages(downloads, ["page_status"], _parse_page_status)
    status = when(is_fetch_successful(), col("page.page_status")).otherwise("failed")
    return pages.select("download_id", "url", status.alias("page_status"))


def extract_contact_details(downloads: DataFrame) -> DataFrame:
    """Extract the name and contact fields of every valid profile; a missing contact field is an empty string."""
    pages = _scrape_contact_pages(
        downloads.filter(is_fetch_successful()),
        ["page_status", "name", *CONTACT_LABELS],
        _parse_profile,
    )
    profile_id = paths.query_parameter("url", "id")
    return pages.filter("page.page_status = 'ok'").select(
        "download_id",
        months.utc_folder("fetched_at").alias("folder"),
        when(profile_id.rlike(r"^[+-]?\d+\z"), profile_id)
        .try_cast("bigint")
        .alias("id"),
        *(f"page.{name}" for name in ("name", *CONTACT_LABELS)),
    )


def export_contacts(contacts: DataFrame, path: str) -> DataFrame:
    """Write contacts as JSON Lines, overwriting the affected month partitions, and read the export back."""
    with files.replacing_parts(contacts.sparkSession, path) as staging_path:
        clustered_writer(contacts, ["folder"]).json(
            staging_path, ignoreNullFields=False
        )
    return contacts.sparkSession.read.json(
        files.literal_path(path), contacts.schema
    ).select(*contacts.columns)


def _scrape_contact_pages(
    downloads: DataFrame, fields: Sequence[str], parser: Callable[[Element], Mapping]
) -> DataFrame:
    return spread(filter_by_kind(downloads, "contact_page")).withColumn(
        "page", scrape_fields(content_if_successful("body"), fields, parser)
    )


def _parse_page_status(page: Element) -> dict[str, str]:
    """Classify a page. A valid profile has its contact block three `div`s deep in the main column's first `div`."""
    first_rows = (column.find("div") for column in page.iterfind(MAIN_COLUMN_XPATH))
    if any(
        row is not None and row.find("div/div/div") is not None for row in first_rows
    ):
        return {"page_status": "ok"}
    return {
        "page_status": "error" if page.find(HIDDEN_NOTICE_XPATH) is None else "hidden"
    }


def _parse_profile(page: Element) -> dict[str, str | None]:
    title = page.find(PRACTICE_NAME_XPATH)
    direct_text_nodes = (
        [] if title is None else [title.text, *(child.tail for child in title)]
    )
    details = {
        field: _extract_labelled_text(page, label, is_link=field == "email").strip()
        for field, label in CONTACT_LABELS.items()
    }
    return {
        **_parse_page_status(page),
        "name": next(filter(None, direct_text_nodes), None),
        **details,
    }


def _extract_labelled_text(page: Element, label: str, is_link: bool) -> str:
    """Return the text after the first `<strong>` containing `label`, or the next sibling link's text if `is_link`."""
    label_element = next(
        (element for element in page.iter("strong") if label in get_text(element)), None
    )
    if label_element is None:
        return ""
    if not is_link:
        return label_element.tail or ""
    parent = next(element for element in page.iter() if label_element in element)
    following_siblings = dropwhile(lambda sibling: sibling is not label_element, parent)
    return next(
        (get_text(sibling) for sibling in following_siblings if sibling.tag == "a"), ""
    )


def classify_contact_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored profile download as 'ok', 'hidden', 'error' or 'failed'."""
    return classify(load(spark, data_dir, "downloads"))


def contact_details_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the contact details of all valid profiles as JSON Lines, partitioned by fetch month."""
    path = Warehouse(spark, output_dir).path("exports/contacts")
    return export_contacts(
        extract_contact_details(load(spark, data_dir, "downloads")), path
    )

"""Registry of data sources and the file pattern that each importer handles."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rxspark.functions import ColumnOrName, column
from rxspark.functions.rows import explode_labels

PRESCRIBING = "prescribing"
ADDRESS_FILES = "prescribing_metadata"
PRACTICE_REGISTER = "practice_details"
CCG_REGISTER = "ccg_details"
DISPENSING_LIST = "dispensing_practices"
LIST_SIZES = "patient_list_size"

# A source has one folder per month, so folder names should fit in driver memory. This limit guards that assumption.
MAX_FOLDERS = 120_000


@dataclass(frozen=True)
class Importer:
    """A group of files from one source that share the same import logic.

    `pattern` is an unanchored, case-sensitive regular expression matched against the path. A source
    depends only on sources in a lower `layer`. If `always` is set, folders are reimported on every
    run because their files are corrected in place.
    """

    name: str
    source_id: str
    pattern: str
    layer: int
    always: bool = False

    def matches(self, path: ColumnOrName) -> Column:
        """Return whether a path matches the pattern."""
        # Strip the leading wildcard: it is redundant in an unanchored search and makes matching quadratic.
        return column(path).rlike(re.sub(r"^\.\*(?=\w)", "", self.pattern))


# All importers by name, in dependency order.
IMPORTERS = {
    importer.name: importer
    for importer in (
        Importer("bnf_codes", "bnf_codes", r"bnf_codes.csv", 0),
        Importer("ccg_boundaries", "ccg_boundaries", r"ccg_boundaries.*\.kml", 0),
        Importer(
            "list_weights", "patient_list_weightings", r"prescribing_units.xlsx", 0
        ),
        Importer("adqs", "adqs", r"adqs_.*csv", 1),
        Importer("ccgs", CCG_REGISTER, r"eccg.csv", 1),
        Importer("practices", PRACTICE_REGISTER, r"epraccur.csv", 2),
        Importer("postcodes", "nhs_postcode_file", r"gridall\.csv", 3),
        Importer("chemicals", ADDRESS_FILES, r"T\d+CHEM.*\.CSV", 4),
        Importer("addresses", ADDRESS_FILES, r"T\d+ADDR.*\.CSV", 4),
        Importer(
            "raw_extracts", PRESCRIBING, r".*Detailed_Prescribing_Information.csv", 5
        ),
        Importer(
            "formatted_extracts",
            PRESCRIBING,
            r".*Detailed_Prescribing_Information_formatted.CSV",
            5,
        ),
        Importer("dispensing", DISPENSING_LIST, r"dispensing_practices.*\.csv", 6),
        Importer(
            "list_sizes", LIST_SIZES, r"patient_list_size_new.csv", 6, always=True
        ),
    )
}


def match_importers(df: DataFrame, path_col: str) -> DataFrame:
    """Emit each row once per importer that matches its `source_id` and `path_col`, adding the importer's `pattern`."""
    source_id = col("source_id")
    path = col(path_col)
    conditions = {
        i.pattern: (source_id == i.source_id) & i.matches(path)
        for i in IMPORTERS.values()
    }
    return df.withColumn("pattern", explode_labels(conditions))

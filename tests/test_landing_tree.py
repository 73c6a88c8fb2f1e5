"""Tests for incremental imports from a landing directory tree. All errors in the input files are synthetic."""

from datetime import date
from decimal import Decimal

from rxspark.plans.dimensions.geography import match_practices_to_boundaries
from rxspark.plans.ingest import boundary_files, deliveries, ledger, list_size_bands
from rxspark.plans.ingest.landing_tree import landing_tree_import
from rxspark.plans.ingest.manifest import get_current_manifest
from rxspark.plans.ingest.prescribing import prescribing_table
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load
from tests.support import (
    ADQ_HEADER,
    DETAILED_FILENAME,
    FORMATTED_FILENAME,
    make_extract_line,
    land,
    write_landing_file,
    rows,
    stopped_at,
    table,
    write_tables,
)


def square(low, high, winding=1):
    corners = [(low, low), (high, low), (high, high), (low, high), (low, low)][
        ::winding
    ]
    return f"<LinearRing><coordinates>{' '.join(f'{x},{y},0' for x, y in corners)}</coordinates></LinearRing>"


def polygon(outer, *holes):
    inner = "".join(f"<innerBoundaryIs>{hole}</innerBoundaryIs>" for hole in holes)
    return (
        f'<Polygon id="p">\n<outerBoundaryIs>{outer}</outerBoundaryIs>{inner}</Polygon>'
    )


def kml(*placemarks):
    body = "".join(
        f"<Placemark><name>{name}</name>{geometry}</Placemark>"
        for name, geometry in placemarks
    )
    return f'<kml xmlns="http://www.opengis.net/kml/2.2"><Document><Folder>{body}</Folder></Document></kml>'.encode()


def get_bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_each_source_is_imported_exactly_once_after_interrupted_run(
    spark, tmp_path, warehouse
):
    def run_import(**options):
        result_df = landing_tree_import(spark, str(tmp_path), warehouse.root, **options)
        return rows(
            result_df, "source_id", "folder", "status", "row_count", "bad_lines"
        )

    landing_dir = tmp_path / "landing"
    land(landing_dir, "adqs/2016_01/adqs_1.csv", "1,01,0.5", header=ADQ_HEADER)
    land(
        landing_dir,
        "adqs/2017_01/adqs_1.csv",
        "2,01,0.5",
        "3,01,0.5",
        "4,,1",
        header=ADQ_HEADER,
    )
    land(landing_dir, "bnf_codes/2017_01/bnf_codes.csv")
    write_landing_file(
        landing_dir, "ccg_boundaries/2017_01/a.kml", kml(("10Q", polygon(square(0, 1))))
    )
    land(
        landing_dir,
        "prescribing_metadata/2017_01/T201701CHEM+SUBS.CSV",
        "01,Name,",
        "",
        header="CODE,NAME,",
    )
    land(
        landing_dir,
        f"prescribing/2017_01/{DETAILED_FILENAME}",
        *[make_extract_line("201701")] * 2,
    )
    land(
        landing_dir,
        f"prescribing/2017_02/{DETAILED_FILENAME}",
        make_extract_line("201702"),
        "short",
        make_extract_line("201701"),
    )
    land(
        landing_dir,
        f"prescribing/2017_03/{DETAILED_FILENAME}",
        make_extract_line("201703"),
    )
    log_records = {"source_id": "adqs", "imported_file": "/old/2016_01/adqs_1.csv"}, {
        "source_id": "bnf_codes"
    }
    table(spark, "import_log", *log_records).write.parquet(
        str(tmp_path / "import_log.parquet")
    )

    with stopped_at("rxspark.plans.ingest.manifest.append_to_log"):
        run_import(before=date(2017, 2, 1))
    assert run_import() == [
        ("adqs", "2016_01", "skipped", None, None),
        ("adqs", "2017_01", "imported", 2, 1),
        ("bnf_codes", "2017_01", "log_error", None, None),
        ("ccg_boundaries", "2017_01", "imported", 1, 0),
        ("prescribing", "2017_01", "skipped", 2, 0),
        ("prescribing", "2017_02", "refused", 0, 2),
        ("prescribing", "2017_03", "waiting", 0, 0),
        ("prescribing_metadata", "2017_01", "imported", 1, 0),
    ]
    assert (
        load(spark, warehouse.root, "adqs").count()
        == prescribing_table(warehouse).read().count()
        == 2
    )
    manifest = rows(get_current_manifest(warehouse).dropna(), "path", "size_bytes")
    assert len(manifest) == 4 and manifest == [
        (path, (landing_dir / path[6:]).stat().st_size) for path, _ in manifest
    ]
    new_records = rows(
        ledger.log_table(warehouse).read().filter("log_id > 2"), "imported_file"
    )
    assert new_records == sorted(
        [*dict(manifest), f"/data/prescribing/2017_01/{FORMATTED_FILENAME}"]
    )


def test_imported_extracts_are_not_rescanned(spark, tmp_path, warehouse):
    land(
        tmp_path,
        f"landing/prescribing/2017_01/{DETAILED_FILENAME}",
        *[make_extract_line("201701") + " " * 10_000] * 1000,
    )
    bytes_before = get_bytes_read(spark)
    landing_tree_import(spark, str(tmp_path), warehouse.root)
    assert get_bytes_read(spark) - bytes_before > 10_000_000

    land(
        tmp_path,
        f"landing/prescribing/2017_02/{DETAILED_FILENAME}",
        make_extract_line("201702"),
    )
    bytes_before = get_bytes_read(spark)
    columns = ("folder", "status", "row_count")
    second_run_df = landing_tree_import(spark, str(tmp_path), warehouse.root)
    assert rows(second_run_df, *columns) == [
        ("2017_01", "skipped", 1000),
        ("2017_02", "imported", 1),
    ]
    third_run_df = deliveries.run_importers(
        spark, str(tmp_path), warehouse.root, steps={}
    )
    assert rows(third_run_df, *columns) == [
        ("2017_01", "skipped", None),
        ("2017_02", "skipped", None),
    ]
    assert get_bytes_read(spark) - bytes_before < 2_000_000


def test_boundary_import_handles_holes_and_multipolygons_and_clears_pending_files(
    spark, tmp_path
):
    root_dir = str(tmp_path)
    landing_dir = tmp_path / "landing/ccg_boundaries"
    islands = f"<MultiGeometry><MultiGeometry>{polygon(square(3, 4))}</MultiGeometry>{polygon(square(20, 22))}"
    new_kml = kml(
        (" A ", polygon(square(0, 10, -1), square(2, 5))),
        ("A", f"{islands}</MultiGeometry>"),
        ("", "<Point/>"),
    )
    write_landing_file(
        landing_dir,
        "2013_04/_old.kml",
        kml(("A", polygon(square(0, 1))), ("B&amp;C", polygon(square(30, 33)))),
    )
    write_landing_file(landing_dir, "2015_07/new.kml", new_kml)
    for name, content in {
        "cut": new_kml[:-17],
        "empty": b"",
        "bytes": new_kml.replace(b"A", b"\xff"),
        "text": b"gone",
    }.items():
        write_landing_file(landing_dir, f"2016_01/{name}.kml", content)

    boundary_files.boundary_files_import(
        spark, root_dir, root_dir, before=date(2015, 1, 1)
    )
    with stopped_at("rxspark.plans.ingest.manifest.append_to_log"):
        boundary_files.boundary_files_import(spark, root_dir, root_dir)
    assert [
        row[1:]
        for row in rows(boundary_files.boundary_files_import(spark, root_dir, root_dir))
    ] == [
        ("A", 1, 1, 0, 5, 1, False),
        ("B&C", 1, 1, 0, 5, 9, True),
        ("A", 3, 3, 1, 20, 100 - 9 + 1 + 4, True),
    ]
    assert rows(ledger.pending_files(spark, root_dir), "folder") == ["2016_01"] * 4
    assert (
        rows(Warehouse(spark, root_dir).read_report("refused_files"), "problem")
        == ["malformed"] * 4
    )

    locations = [
        (name, "A", coord, coord)
        for name, coord in {
            "edge": 8.0,
            "hole": 2.5,
            "island": 3.5,
            "old": 31.0,
        }.items()
    ]
    locations_df = create_literal_df(
        spark, locations, "practice string, ccg string, lon double, lat double"
    )
    rings_df = boundary_files.get_current_rings(
        boundary_files.boundary_table(Warehouse(spark, root_dir)).read()
    )
    assert [
        row[1] for row in rows(match_practices_to_boundaries(locations_df, rings_df))
    ] == ["A", None, "A", "B&C"]


def test_list_size_weighting_uses_bands_from_each_file_header(
    spark, tmp_path, warehouse
):
    def write_list_size_file(path_prefix, header, *lines):
        land(
            tmp_path,
            f"in/landing/patient_list_size/{path_prefix}_patient_list_size_new.csv",
            *lines,
            header=header,
        )

    weights = [
        {"folder": "2010_01", "scheme": "withdrawn", "weight": "9"},
        {"age_to": 99, "weight": "1"},
        {"age_from": 3, "age_to": 7, "weight": "2.01"},
        {"sex": "female", "age_from": 75, "weight": "5"},
    ]
    data_dir = write_tables(tmp_path / "in", list_weights=weights)
    write_list_size_file(
        "2016_03/a",
        "male_5_9,pct,Practice,MALE_0-4,female_75+",
        "9,x,A,9,9",
        "10,x,A,100,",
        '1,x," B",0,1',
    )
    write_list_size_file(
        "2016_03/b",
        "practice,male_0_9,female_70_plus",
        "C,10,7",
        " ,1,1",
        "D,many,1",
        "E,1",
    )
    write_list_size_file("2016_06/a", "A,1,2")
    write_list_size_file("2016_06/b", "practice,male_0_4,male_4_9", "A,1,2")
    write_list_size_file("2016_06/c", "practice,male_70_plus,male_75", "A,1,2")

    for _ in range(2):
        assert rows(
            list_size_bands.list_size_bands_import(
                spark, data_dir, warehouse.root
            ).drop("folder")
        ) == [
            (" B", "astro_pu", 2, 2, Decimal("1.606") + 5),
            ("A", "astro_pu", 2, 110, Decimal("16.06") + Decimal("140.4")),
            ("C", "astro_pu", 1, 17, Decimal("15.05")),
        ]
    band_counts_df = (
        list_size_bands.band_counts_table(warehouse).read().filter("practice = 'C'")
    )
    assert rows(band_counts_df, "sex", "age_from", "age_to", "patients") == [
        ("female", 70, None, 7),
        ("male", 0, 9, 10),
    ]
    assert [
        row[1]
        for row in rows(warehouse.read_report("refused_files"), "path", "problem")
    ] == [
        "no_header",
        "bad_bands",
        "bad_bands",
    ]
    quarantine_df = spark.read.parquet(warehouse.path("quarantine/list_size_bands"))
    assert rows(quarantine_df, "reason") == ["bad_type", "field_count", "missing"]
    assert ledger.log_table(warehouse).read().count() == 4

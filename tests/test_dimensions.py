import random
import re
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxspark.plans.dimensions import (
    ccgs,
    dispensing,
    drugs,
    geography,
    matching,
    practices,
    snapshots,
)
from rxspark.runtime import checkpoint
from rxspark.sources.tables import load
from rxspark.sql import load_sql
from tests.support import (
    assert_same_rows,
    contains,
    get_test_data_dir,
    land,
    time_after,
    rows,
    run_sql,
    table,
    write_tables,
)

ADDRESS_SOURCE = {"source_id": "prescribing_metadata"}
DISPENSING_SOURCE = {"source_id": "dispensing_practices"}


def test_bnf_import_is_order_independent_and_keeps_withdrawn_codes(spark, warehouse):
    editions = table(
        spark,
        "bnf_codes",
        {
            "folder": "2017_01",
            "chapter_code": "01",
            "chapter": "New",
            "section_code": " ",
            "para_code": "010101",
        },
        {
            "folder": "2016_01",
            "chapter_code": "01",
            "chapter": "Old",
            "section_code": "0101",
            "section": "Gone",
        },
    )
    for folder in ("2016_01", "2017_01", "2016_01"):
        merged = drugs.import_bnf_codes(
            editions.filter(editions.folder == folder), warehouse
        )
    assert rows(merged) == [
        ("chapter", "01", "New", None, "2016_01", False),
        ("para", "010101", None, "01", "2017_01", False),
        ("section", "0101", "Gone", "01", "2016_01", True),
    ]


def test_decode_without_broadcast_matches_reference_sql(spark, like_a_cluster):
    data_dir = get_test_data_dir("sf0.001")
    prescribing = load(spark, data_dir, "prescribing").select("id", "bnf_code")
    decoded = drugs.decode(
        prescribing, load(spark, data_dir, "bnf_codes"), max_broadcast_bytes=0
    )
    assert_same_rows(decoded, run_sql(load_sql("bnf_decode"), data_dir))


def test_chemical_upsert_keeps_latest_name_when_older_file_arrives_late(
    spark, tmp_path
):
    land(
        tmp_path,
        "first/landing/prescribing_metadata/2017_02/T201702CHEM SUBS.CSV",
        '01,"New, name",',
        "02,Stays,",
    )
    land(
        tmp_path,
        "second/landing/prescribing_metadata/2016_02/T201602CHEM+SUBS.CSV",
        "01,Old,",
        "03, ,",
    )
    land(
        tmp_path,
        "second/landing/prescribing_metadata/2017_03/T201703CHEM+SUBS.csv",
        "01,Wrong suffix,",
    )
    for data_dir in ("first", "second"):
        chemicals = drugs.chemical_dimension(
            spark, str(tmp_path / data_dir), str(tmp_path / "out")
        )
    assert rows(chemicals) == [
        ("01", "New, name", "2016_02", "2017_02"),
        ("02", "Stays", "2017_02", "2017_02"),
    ]


def test_newer_null_adq_rate_overrides_older_rate_and_zero_is_valid(spark, warehouse):
    older_rates = [
        {"folder": "2016_01", "bnf_code": code, "adq_per_quantity": rate}
        for code, rate in (("a", 2), ("b", 0))
    ]
    drugs.import_adqs(table(spark, "adqs", *older_rates), warehouse)
    rates = drugs.import_adqs(table(spark, "adqs", {"bnf_code": "a"}), warehouse)
    usage = drugs.daily_doses(
        table(spark, "prescribing", {"bnf_code": "a"}, {"bnf_code": "b"}), rates
    )
    assert rows(usage, "section", "daily_doses", "unmatched_quantity") == [
        ("a", 0, 1),
        ("b", 0, 0),
    ]


def test_address_file_does_not_overwrite_register(spark, warehouse):
    register = table(
        spark, "org_records", {"code": "A", "name": " Register ", "folder": "2016_01"}
    )
    address_rows = (
        {**ADDRESS_SOURCE, "code": code, "name": "File", "address": "x"}
        for code in "AB"
    )
    addresses = table(spark, "org_records", *address_rows)
    for records in (register, addresses, addresses):
        practice_table = practices.import_practices(records, warehouse)
    assert rows(
        practice_table.read(),
        "practice",
        "name",
        "address",
        "first_folder",
        "last_folder",
    ) == [
        ("A", "Register", None, "2016_01", "2017_01"),
        ("B", "File", "x", "2017_01", "2017_01"),
    ]


def test_geocoding_and_dispensing_jobs_update_same_practice_table(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "in",
        org_records=[
            *(
                {"code": code, "name": "Twin  Surgery", "postcode": "qa1 1aa"}
                for code in "AB"
            ),
            {"code": "C", "name": "Elsewhere"},
            *(
                {
                    **DISPENSING_SOURCE,
                    "name": "TWIN SURGERY ",
                    "postcode": "QA11AA",
                    "gp_count": gp_count,
                }
                for gp_count in (2, 5)
            ),
            {**DISPENSING_SOURCE, "name": "Elsewhere"},
        ],
        postcodes=[
            {"postcode": "QA1 1AA", "lon": 1.0, "lat": 2.0},
            {"postcode": "QA1 1AA", "lon": 9.0},
        ],
    )
    for job in (
        geography.geocode_practices,
        dispensing.dispensing_status,
        practices.practice_dimension,
    ):
        job(spark, data_dir, warehouse.root)
    practices_df = practices.practice_table(warehouse).read()
    assert rows(
        practices_df, "practice", "lon", "dispensing", "gp_count", "ambiguous"
    ) == [
        ("A", 1.0, True, 5, True),
        ("B", 1.0, True, 5, True),
        ("C", None, False, None, False),
    ]
    assert rows(warehouse.read_report("unlocated_practices"), "practice") == ["C"]
    report_df = warehouse.read_report("doubtful_dispensing_entries")
    assert rows(report_df, "name", "problem") == [
        ("elsewhere", "unmatched"),
        ("twin surgery", "ambiguous"),
    ]


def test_derived_columns_are_cleared_when_postcode_or_name_changes(
    spark, tmp_path, warehouse
):
    records = [
        {"code": code, "name": code, "postcode": "AA1"}
        for code in ("moves", "renames", "stays")
    ]
    postcodes = [{"postcode": "AA1", "lon": 1.0, "lat": 2.0}]
    initial_dir = write_tables(
        tmp_path / "1",
        org_records=records + [row | DISPENSING_SOURCE for row in records],
        postcodes=postcodes,
    )
    for job in (geography.geocode_practices, dispensing.dispensing_status):
        job(spark, initial_dir, warehouse.root)
    changes = ({"postcode": "BB2"}, {"name": "New"}, {"postcode": "aa 1"})
    updated_records = [
        row | change | {"folder": "2017_02"} for row, change in zip(records, changes)
    ]
    practices.practice_dimension(
        spark, write_tables(tmp_path / "2", org_records=updated_records), warehouse.root
    )
    assert rows(
        practices.practice_table(warehouse).read(),
        "practice",
        "postcode_key",
        "lon",
        "dispensing",
    ) == [
        ("moves", None, None, None),
        ("renames", "AA1", 1.0, None),
        ("stays", "AA1", 1.0, True),
    ]


def test_ccg_dimension_merges_all_new_files_and_keeps_latest_values(
    spark, tmp_path, warehouse
):
    def run_merge(run_id, *folder_code_pairs):
        records = [
            {"source_id": "ccg_details", "folder": folder, "code": code, "name": folder}
            for folder, code in folder_code_pairs
        ]
        data_dir = write_tables(tmp_path / run_id, org_records=records)
        return rows(
            ccgs.ccg_dimension(spark, data_dir, warehouse.root),
            "ccg",
            "name",
            "outcome",
        )

    run_merge("1", ("2016_06", "A"))
    assert run_merge("2", ("2016_07", "B"), ("2016_08", "C"), ("2015_01", "A")) == [
        ("A", "2016_06", "kept"),
        ("B", "2016_07", "kept"),
        ("C", "2016_08", "inserted"),
    ]
    assert run_merge("3", ("2015_02", "C"))[2] == ("C", "2016_08", "kept")


def test_ccg_merge_is_idempotent(spark, warehouse):
    ccg_table = ccgs.get_ccg_table(warehouse)
    ccgs.merge_ccgs(
        table(spark, "org_records", *({"code": code, "name": "Old"} for code in "ABC")),
        ccg_table,
    )
    incoming = table(
        spark,
        "org_records",
        {"code": "A", "name": " Old "},
        {"code": "B"},
        {"code": "D", "name": "New"},
    )
    for outcomes in (
        ["unchanged", "updated", "kept", "inserted"],
        ["unchanged", "unchanged", "kept", "unchanged"],
    ):
        ccgs.merge_ccgs(incoming, ccg_table)
        assert rows(ccg_table.read(), "ccg", "name", "outcome") == list(
            zip("ABCD", ["Old", None, "Old", "New"], outcomes)
        )


def test_address_history_adds_version_for_reverted_name_but_not_for_gap(spark):
    names_by_month = {1: None, 3: " ", 4: "B", 6: None}
    records = (
        {**ADDRESS_SOURCE, "code": "A", "folder": f"2016_0{month}", "name": name}
        for month, name in names_by_month.items()
    )
    history = practices.build_address_history(table(spark, "org_records", *records))
    assert rows(history, "valid_from", "valid_to", "last_seen") == [
        (date(2016, 1, 1), date(2016, 4, 1), date(2016, 3, 1)),
        (date(2016, 4, 1), date(2016, 6, 1), date(2016, 4, 1)),
        (date(2016, 6, 1), None, date(2016, 6, 1)),
    ]


def test_only_changed_snapshots_are_stored(spark, tmp_path):
    names_by_folder = {
        "2016_01": ["x", None],
        "2016_02": [None, "x"],
        "2016_03": ["x", "x", ""],
        "2016_04": ["x", None],
    }
    records = [
        {"folder": folder, "name": name}
        for folder, names in names_by_folder.items()
        for name in names
    ]
    changes = snapshots.snapshot_changes(
        spark, write_tables(tmp_path / "in", org_records=records), str(tmp_path)
    )
    assert [row[1:] for row in rows(changes, "folder", "added", "removed")] == [
        (2, 0),
        (0, 0),
        (2, 1),
        (1, 2),
    ]
    stored_partitions = sorted(
        folder.name[-7:]
        for folder in tmp_path.glob("changed_snapshots/source_id=*/folder=*")
    )
    assert stored_partitions == ["2016_01", "2016_03", "2016_04"]


def square(low, high):
    corners = [(low, low), (high, low), (high, high), (low, high), (low, low)]
    return (
        "<LinearRing><coordinates>\n"
        + "\t".join(f"{x},{y},0" for x, y in corners)
        + "</coordinates></LinearRing>"
    )


def polygon(outer, *holes):
    inner = "".join(
        f"<innerBoundaryIs>{square(*hole)}</innerBoundaryIs>" for hole in holes
    )
    return (
        f"<Polygon><outerBoundaryIs>{square(*outer)}</outerBoundaryIs>{inner}</Polygon>"
    )


def kml(*placemarks, **overrides):
    placemarks_xml = "".join(
        f"<Placemark><name>{name}</name>{shape}</Placemark>"
        for name, shape in placemarks
    )
    body = f'<kml xmlns="http://www.opengis.net/kml/2.2"><Folder><Folder>{placemarks_xml}</Folder></Folder></kml>'
    return {"kind": "boundary_kml", "body": body, **overrides}


def test_ccg_boundaries_use_all_polygons_from_latest_document_per_ccg(
    spark, tmp_path, warehouse
):
    multi_geometry = f"<MultiGeometry>{polygon((0, 9), (1, 2), (3, 4))}{polygon((20, 21))}</MultiGeometry>"
    downloads = [
        kml(
            (" A ", multi_geometry),
            ("A", polygon((30, 31))),
            ("B", "<Point/>"),
            (" ", polygon((0, 1))),
            fetched_at=time_after(1),
        ),
        kml(("A", polygon((7, 8))), ("B", polygon((5, 6)))),
        kml(("B", polygon((0, 1))), status=500),
        kml(("B", polygon((0, 1)) + "<unclosed>")),
    ]
    rings = rows(
        geography.ccg_boundaries(
            spark, write_tables(tmp_path / "in", downloads=downloads), warehouse.root
        )
    )
    assert [(*ring[:4], len(ring[4]), ring[4][1]) for ring in rings] == [
        ("A", 1, 0, 1, 5, (9, 0)),
        ("A", 1, 1, 1, 5, (2, 1)),
        ("A", 1, 2, 1, 5, (4, 3)),
        ("A", 2, 0, 1, 5, (21, 20)),
        ("A", 3, 0, 1, 5, (31, 30)),
        ("B", 1, 0, 2, 5, (6, 5)),
    ]
    skipped = warehouse.read_report("skipped_boundary_documents")
    assert rows(skipped, "download_id", "problem") == [(3, "failed"), (4, "malformed")]


def test_boundaries_and_spatial_join_match_python_reference(spark):
    data_dir, shapes = get_test_data_dir("sf0.1"), {}
    documents_sql = "FROM downloads WHERE kind = 'boundary_kml' AND status = 200 ORDER BY fetched_at, download_id"
    for body in run_sql(documents_sql, data_dir)["body"].to_pylist():
        for name, placemark in re.findall(
            "<Placemark><name> *([^< ]+) *</name>(.*?)</Placemark>", body, re.S
        ):
            if polygons := re.findall("<Polygon>(.*?)</Polygon>", placemark, re.S):
                ring_texts = [
                    re.findall("<coordinates>([^<]*)", polygon_xml)
                    for polygon_xml in polygons
                ]
                shapes[name] = [
                    [parse_ring(ring) for ring in rings] for rings in ring_texts
                ]
    actual_rings = rows(
        geography.ccg_boundaries(spark, data_dir),
        "ccg",
        "polygon_no",
        "ring_no",
        "points",
    )
    assert [[snap_to_grid(*point) for point in row[3]] for row in actual_rings] == [
        ring for name in sorted(shapes) for rings in shapes[name] for ring in rings
    ]
    expected = [
        (
            row["practice"],
            find_containing_shape(shapes, snap_to_grid(row["lon"], row["lat"])),
        )
        for row in run_sql(load_sql("geocode_practices"), data_dir).to_pylist()
        if row["lon"] is not None
    ]
    assert rows(
        geography.practices_in_boundaries(spark, data_dir), "practice", "located_ccg"
    ) == sorted(expected)


def snap_to_grid(lon, lat):
    return round(float(lon) * 1e7), round(float(lat) * 1e7)


def parse_ring(text):
    return [snap_to_grid(*point.split(",")[:2]) for point in text.split()]


def find_containing_shape(shapes, point):
    return min(
        (name for name in shapes for rings in shapes[name] if contains(rings, point)),
        default=None,
    )


def test_fuzzy_matching_distinguishes_true_matches_from_similar_records(spark):
    location = {"address": "1 High Street, Elby", "postcode": "QA1 1AA"}
    old_location = {"address": "9 Low Lane", "postcode": "QB2 2BB"}
    records = table(
        spark,
        "org_records",
        {"code": "OAK", "name": "Oakfield Medical Centre", **location},
        {
            **ADDRESS_SOURCE,
            "folder": "2011_01",
            "code": "OLD",
            "name": "Oakfield Medical Centre",
            **location,
        },
        {
            **ADDRESS_SOURCE,
            "folder": "2011_01",
            "code": "OAK",
            "name": "Dr Lomvap",
            **old_location,
        },
        {"code": "ASH", "name": "Ashgrove Surgery", **location},
        *(
            {"code": code, "name": "Twin Clinic", "postcode": "QC3 3CC"}
            for code in ("T1", "T2")
        ),
    )
    cases = [
        ({"name": "OAKFIELD  medical centre", "postcode": "qa11aa"}, "OAK", "exact"),
        ({"name": "The Oakfeild Med Ctr", **location}, "OAK", "fuzzy"),
        ({"name": "Ashgrové", "address": "1 High St, Elby"}, "ASH", "fuzzy"),
        (
            {"name": "Lomvap Practice", "address": "9 Low Ln", "postcode": "QB2 2BB"},
            "OAK",
            "fuzzy",
        ),
        ({"name": "Twin Clinic", "postcode": "QC3 3CC"}, None, "ambiguous"),
        ({"name": "Renamed Long Ago", **old_location}, "OAK", "address_only"),
        ({"name": "Village Pharmacy", **location}, None, "unmatched"),
        (
            {
                "name": "Ashgrove Surgery",
                "address": "77 Far Way, Morton",
                "postcode": "ZZ9 9ZZ",
            },
            None,
            "unmatched",
        ),
        ({}, None, "unmatched"),
    ]
    entries = dispensing.get_latest_dispensing_list(
        table(
            spark,
            "org_records",
            *({**DISPENSING_SOURCE, **entry} for entry, *_ in cases),
        )
    )
    matches = rows(
        matching.match_entries_to_practices(entries, records),
        "row_id",
        "practice",
        "status",
    )
    assert [row[1:] for row in matches] == [case[1:] for case in cases]


def test_all_block_candidates_are_scored_and_oversized_blocks_add_no_false_matches(
    spark,
):
    location = {"address": "1 High Street", "postcode": "QA1 1AA"}
    records = table(
        spark,
        "org_records",
        {
            "code": "NORTH",
            "name": "Oakfield North Road Surgery",
            "folder": "2016_12",
            **location,
        },
        {"code": "SOUTH", "name": "Oakfield South Road Surgery", **location},
        *(
            {"code": f"V{n}", "name": "Village Surgery", "postcode": f"QV{n} {n}VV"}
            for n in range(5)
        ),
    )
    entry_rows = [
        {"name": "Oakfeild Nrth Road Surgery", **location},
        {"name": "Oakfield North Road Surgery", **location},
        {"name": "The Village Practice", "postcode": "QV3 3VV"},
        {"name": "The Village Practice"},
    ]
    entries = dispensing.get_latest_dispensing_list(
        table(
            spark,
            "org_records",
            *({**DISPENSING_SOURCE, **entry} for entry in entry_rows),
        )
    )
    other_expected = [(2, "NORTH", "exact"), (3, "V3", "fuzzy"), (4, None, "ambiguous")]
    for max_block_size in (50, 1):
        matches = matching.match_entries_to_practices(
            entries, records, max_holders=max_block_size
        )
        assert rows(matches, "row_id", "practice", "status") == [
            (1, "NORTH", "fuzzy"),
            *other_expected,
        ]


def test_matches_are_found_when_many_practices_share_a_name(spark, like_a_cluster):
    shared_name = {"name": "Village Surgery"}
    same_name_practices = [
        {
            "code": f"V{n}",
            **shared_name,
            "address": f"{n} Mill Way, Elby",
            "postcode": f"QV{n} 1VV",
        }
        for n in range(matching.MAX_BLOCK_SIZE + 10)
    ]
    target_practice = {
        "code": "MEANT",
        **shared_name,
        "address": "12 Orchard Walk, Morton",
        "postcode": "QM7 4RT",
    }
    # The typos in these addresses and postcodes are synthetic.
    cases = [
        (
            {"address": "12 Orchrd Walk, Morton", "postcode": "QM7 4RX"},
            "MEANT",
            "fuzzy",
        ),
        ({"address": "12 Orchrd Wlak, Mortn", "postcode": "QN7 4RX"}, "MEANT", "fuzzy"),
        ({"address": "12 Orchard Walk", "postcode": "QM7"}, "MEANT", "fuzzy"),
        ({"postcode": "QM7 4RX"}, "MEANT", "fuzzy"),
        (
            {"address": "Unit C, Southgate Precinct", "postcode": "ZZ9 9ZZ"},
            None,
            "unmatched",
        ),
        ({}, None, "ambiguous"),
    ]
    entries = dispensing.get_latest_dispensing_list(
        table(
            spark,
            "org_records",
            *({**DISPENSING_SOURCE, **shared_name, **entry} for entry, *_ in cases),
        )
    )
    matches = matching.match_entries_to_practices(
        entries, table(spark, "org_records", target_practice, *same_name_practices)
    )
    assert [row[1:] for row in rows(matches, "row_id", "practice", "status")] == [
        case[1:] for case in cases
    ]


def test_candidate_pairs_stay_bounded_for_shared_name_with_address_and_postcode_typos(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_tiled_pairs = matching._tiled_pairs
    pair_counts = []

    def random_letters(length):
        return "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVW", k=length))

    def spy_tiled_pairs(*args):
        pairs = checkpoint(original_tiled_pairs(*args))
        pair_counts.append(pairs.count())
        return pairs

    practice_rows = [
        {
            "code": f"V{n}",
            "name": "Village",
            "address": random_letters(20),
            "postcode": random_letters(6),
        }
        for n in range(400)
    ]
    # The typos are synthetic, and placed to break both the prefix and suffix blocking keys.
    corrupted_rows = [
        {
            **row,
            "address": f"X{row['address'][1:-1]}X",
            "postcode": row["postcode"][:-1],
        }
        for row in practice_rows
    ]
    entries = dispensing.get_latest_dispensing_list(
        table(
            spark,
            "org_records",
            *({**row, **DISPENSING_SOURCE, "code": None} for row in corrupted_rows),
        )
    )
    monkeypatch.setattr(matching, "_tiled_pairs", spy_tiled_pairs)
    matches = matching.match_entries_to_practices(
        entries, table(spark, "org_records", *practice_rows)
    )
    assert rows(matches, "row_id", "practice") == [(n + 1, f"V{n}") for n in range(400)]
    assert 400 <= sum(pair_counts) <= 3 * 400


def test_block_size_limit_does_not_change_matches(spark):
    rng = random.Random(0)
    # These near-duplicates and misspellings are synthetic.
    field_values = {
        "name": [
            "Village Surgery",
            "Village Clinic",
            "Vilage Surgery",
            "Villa Park",
            "Oak",
            "Oak Clinic",
            "Elm",
            None,
        ],
        "address": [
            *(
                f"{n} Mill Way{town}"
                for n in range(6)
                for town in ("", ", Elby", ", Elbyx")
            ),
            None,
        ],
        "postcode": [
            *(f"QV{n}{suffix}" for n in range(4) for suffix in ("", " 1VV", " 1VX")),
            None,
        ],
    }

    def random_fields():
        return {field: rng.choice(values) for field, values in field_values.items()}

    practice_rows = [
        {"code": f"P{n}", "folder": f"2016_0{rng.randint(1, 3)}", **random_fields()}
        for n in range(300)
    ]
    practice_rows.append({"code": "BARE", "name": "Oak Clinic"})
    records = table(spark, "org_records", *practice_rows)
    entries = dispensing.get_latest_dispensing_list(
        table(
            spark,
            "org_records",
            *({**DISPENSING_SOURCE, **random_fields()} for _ in range(400)),
        )
    )
    actual, expected = (
        rows(
            matching.match_entries_to_practices(
                entries, records, max_holders=max_block_size
            )
        )
        for max_block_size in (1, len(practice_rows))
    )
    assert actual == expected
    assert {row[-1] for row in expected} == {
        "exact",
        "fuzzy",
        "address_only",
        "ambiguous",
        "unmatched",
    }


def test_blocking_finds_all_cross_join_matches_with_typo_in_every_field(spark):
    records = load(spark, get_test_data_dir("sf0.1"), "org_records").filter(
        "source_id = 'practice_details'"
    )
    records = records.dropna(subset=["code", "name", "address", "postcode"])
    rng = random.Random(1)
    practice_rows = rows(records.select("name", "address", "postcode").distinct())

    def replace_random_char(text):
        index = rng.choice([i for i, char in enumerate(text) if char.isalnum()] or [0])
        return f"{text[:index]}x{text[index + 1 :]}"

    # The typos are synthetic.
    corrupted_rows = (
        dict(zip(("name", "address", "postcode"), map(replace_random_char, row)))
        for row in practice_rows
    )
    entries = dispensing.get_latest_dispensing_list(
        table(
            spark,
            "org_records",
            *({**DISPENSING_SOURCE, **entry} for entry in corrupted_rows),
        )
    )
    pairs = checkpoint(entries.select("row_id", matching._parts().alias("parts")))
    pairs = pairs.crossJoin(records.select(matching._parts().alias("known")).distinct())
    best_scores = pairs.groupBy("row_id").agg(
        F.max(matching._match_score(col("parts"), col("known"))).alias("score")
    )
    expected = set(rows(best_scores.filter(col("score") >= matching.MIN_SCORE)))
    assert len(expected) > 0.9 * len(practice_rows)
    assert expected <= set(
        rows(matching.match_entries_to_practices(entries, records), "row_id", "score")
    )


def test_fuzzy_matching_precision_and_recall_with_corrupted_and_held_out_entries(spark):
    data_dir = get_test_data_dir("sf0.1")
    rng = random.Random(0)
    practice_rows = run_sql(
        f"""SELECT practice, name, address, postcode
            FROM ({load_sql('practice_dimension')}) JOIN ({load_sql('practice_lineage')}) USING (practice)
            WHERE codes = 1 AND name || address || postcode IS NOT NULL ORDER BY practice""",
        data_dir,
    ).to_pylist()

    def add_typo(text):
        index = rng.randrange(len(text) - 1)
        return (
            text[:index] + rng.choice(["", "x", "x" + text[index]]) + text[index + 1 :]
        )

    # These name and address corruptions are synthetic.
    corruptions = [
        lambda row: {"name": add_typo(row["name"])},
        lambda row: {"name": add_typo(add_typo(row["name"])).upper()},
        lambda row: {"name": row["name"].split()[0]},
        lambda row: {"name": row["name"][:12]},
        lambda row: {"name": "The " + add_typo(row["name"]), "postcode": None},
        lambda row: {
            "address": add_typo(row["address"]),
            "postcode": add_typo(row["postcode"]),
        },
        lambda row: {
            field: add_typo(row[field]) for field in ("name", "address", "postcode")
        },
    ]
    entries = table(
        spark,
        "org_records",
        *(
            {**DISPENSING_SOURCE, **row, **rng.choice(corruptions)(row)}
            for row in practice_rows
        ),
    )
    held_out = [row["practice"] for row in practice_rows[::5]]
    records = load(spark, data_dir, "org_records")
    matches = matching.match_entries_to_practices(
        dispensing.get_latest_dispensing_list(entries),
        records.filter(~records.code.isin(held_out)),
    )
    pairs = [
        (predicted, row["practice"])
        for (_, predicted), row in zip(
            rows(matches, "row_id", "practice"), practice_rows
        )
        if predicted
    ]
    true_positives = sum(predicted == expected for predicted, expected in pairs)
    assert true_positives / len(pairs) >= 0.99
    assert true_positives / (len(practice_rows) - len(held_out)) >= 0.97

import hashlib
import os
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import islice
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from rxspark import runtime
from rxspark.sources import files, trees, zips
from rxspark.sources.landing import is_data_line, read_lines
from rxspark.sources.literals import create_literal_df
from rxspark.sources.pages import parse_html
from rxspark.sources.schema import (
    Field,
    build_schema,
    parse_lines,
    find_schema_violations,
)
from rxspark.sources.tables import SCHEMAS
from tests.support import (
    EXTRACT_HEADER,
    list_data_files,
    land,
    rows,
    stopped_at,
    make_zip,
)

JANUARY, FEBRUARY, MARCH = (date(2017, month, 1) for month in (1, 2, 3))


def test_lines_are_numbered_across_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    lines = ["" if n % 7 == 0 else f"line {n} é\rsame line" for n in range(600)]
    land(tmp_path / "a root [1]", "s/2017_01/a b+c 100%.csv", *lines)
    result_df = read_lines(spark, str(tmp_path / "a root [1]"), "s")
    assert rows(result_df) == [
        ("/data/s/2017_01/a b+c 100%.csv", n, line)
        for n, line in enumerate([EXTRACT_HEADER, *lines], 1)
    ]


def test_part_files_are_read_as_one_file_with_one_header(spark, tmp_path):
    for part, lines in enumerate([["a", "b"], [], ["c"]]):
        land(tmp_path, f"s/2017_01/big.CSV/part-{part:05}.csv", *lines)
    result_df = read_lines(spark, str(tmp_path))
    assert rows(result_df) == [
        ("/data/s/2017_01/big.CSV", n, line)
        for n, line in enumerate([EXTRACT_HEADER, *"abc"], 1)
    ]


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    land(tmp_path, "s/2017_01/wanted.csv", "a")
    # This synthetic file is not valid gzip, so reading it would fail.
    land(tmp_path, "s/2017_01/other.csv.gz", "b")
    assert rows(
        read_lines(spark, str(tmp_path), "s", col("path").rlike("wanted")), "line"
    ) == [EXTRACT_HEADER, "a"]
    assert read_lines(spark, str(tmp_path), "absent").count() == 0


def write_edge_case_filenames(root):
    names = [
        "2017_01/a_x.csv",
        "2017_01/_b_x.csv",
        "2017_01/.c x+%.csv",
        "_old/x.csv",
        "2017_01/_d=1.csv",
    ]
    for name in [*names, "2017_01/_big.csv/part-0", "2017_01/_big.csv/part-1"]:
        land(root, f"s/{name}", "line", header="h")
    for empty_file in (
        "empty.csv",
        "_SUCCESS",
        "_big.csv/_SUCCESS",
        ".gone.csv.crc",
        "half.csv._COPYING_",
    ):
        (root / "s/2017_01" / empty_file).touch()
    return [f"/data/s/{name}" for name in names]


@pytest.mark.parametrize("numbered", [True, False])
def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path, numbered):
    expected = {path: 1 for path in write_edge_case_filenames(tmp_path)}
    expected |= {"/data/s/2017_01/_big.csv": 2, "/data/s/2017_01/empty.csv": 0}
    lines_df = read_lines(spark, str(tmp_path), "s", numbered=numbered)
    assert (
        dict(rows(lines_df.groupBy("path").agg(count_if(is_data_line())))) == expected
    )


@pytest.mark.parametrize("tasks_can_open", [True, False])
def test_list_store_returns_all_data_files(
    spark, tmp_path, monkeypatch, tasks_can_open
):
    monkeypatch.setattr(files, "tasks_can_open", lambda uri: tasks_can_open)
    expected = {path: 9 for path in write_edge_case_filenames(tmp_path)}
    expected |= {"/data/s/2017_01/_big.csv": 18, "/data/s/2017_01/empty.csv": 0}
    listing_df = trees.list_store(spark, str(tmp_path), "landing")
    assert listing_df.columns == ["path", "store", "size_bytes", "created_at"]
    assert dict(rows(listing_df, "path", "size_bytes")) == expected


def test_unreadable_hidden_file_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "tasks_can_open", lambda uri: False)
    land(tmp_path, "s/2017_01/_b.csv", "line")
    with pytest.raises(OSError, match="2017_01/_b.csv"):
        read_lines(spark, str(tmp_path), "s")


def test_detects_headers_without_line_numbers_or_materializing_text(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "20000")
    set_conf("spark.sql.files.openCostInBytes", "0")
    lines = [hashlib.sha256(bytes(n)).hexdigest() for n in range(3000)]
    land(tmp_path, "s/2017_01/long.csv", *lines, EXTRACT_HEADER)
    for i in range(20):
        land(tmp_path, f"s/2017_01/{i}.csv", "short")

    def get_bytes_written():
        return sum(
            file.stat().st_size
            for file in set(Path(runtime.get_shared_dir(spark)).rglob("*part-*"))
            - files_before
        )

    files_before = set(Path(runtime.get_shared_dir(spark)).rglob("*part-*"))
    for numbered in (False, True):
        result_df = read_lines(spark, str(tmp_path), "s", numbered=numbered).filter(
            is_data_line()
        )
        assert rows(result_df, "line") == sorted(
            [*lines, EXTRACT_HEADER, *["short"] * 20]
        )
        assert get_bytes_written() < 20_000


def test_lines_are_cast_and_validated_against_schema(spark):
    schema = build_schema(
        [
            {"name": "code", "type": "STRING", "mode": "REQUIRED"},
            {"name": "cost", "type": "float"},
        ]
    )
    raw_lines = ["code,cost", " 0702 ,1.000005", "0702,", ",x", "0702", ""]
    lines_df = create_literal_df(
        spark,
        [("f", n, line) for n, line in enumerate(raw_lines, 1)],
        SCHEMAS["landed_lines"],
    )
    valid_df = parse_lines(lines_df, schema).filter("valid")
    assert rows(valid_df, "line_no", "code", "cost") == [
        (2, "0702", Decimal("1.00001")),
        (3, "0702", None),
    ]
    assert rows(
        find_schema_violations(lines_df, schema), "line_no", "field", "problem"
    ) == [
        (4, "code", "missing"),
        (4, "cost", "bad_type"),
        (5, "line", "field_count"),
    ]


@pytest.mark.parametrize("kind, mode", [("blob", "required"), ("string", "repeated")])
def test_field_rejects_unknown_types_and_modes(kind, mode):
    with pytest.raises(ValueError):
        Field("x", kind, mode)


def test_create_append_and_replace(spark, warehouse, set_conf):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = warehouse.table("t", "code string, n int", partition_by=["code"])
    assert rows(table.read()) == []
    for write, row in [
        (table.create, ("01", 1)),
        (table.create, ("02", 2)),
        (table.append, ("01", 1)),
    ]:
        write(create_literal_df(spark, [row], table.schema))
    assert rows(table.read()) == [("01", 1), ("01", 1)]
    table.replace(create_literal_df(spark, [("03", 3)], table.schema))
    assert rows(table.read()) == [("03", 3)]


def test_upsert_rewrites_only_affected_buckets(spark, warehouse):
    table = warehouse.keyed_table("t", "key bigint, value bigint", ["key"])
    table.upsert(spark.range(200).selectExpr("id AS key", "0L AS value"))
    files_before = list_data_files(table.stored.path)
    table.upsert(create_literal_df(spark, [(7, 1)], "key bigint, value bigint"))
    assert rows(table.read()) == [(key, int(key == 7)) for key in range(200)]
    assert len(files_before - list_data_files(table.stored.path)) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.keyed_table("t", "key bigint, value bigint", ["key"])
    table.upsert(spark.range(50).selectExpr("id AS key", "id AS value"))
    with pytest.raises(Exception, match="on purpose"):
        table.update(
            lambda df: df.withColumn(
                "value", expr("if(key = 49, raise_error('on purpose'), 0L)")
            )
        )
    assert rows(table.read(), "value") == list(range(50))


def test_failed_replace_keeps_previous_table_and_removes_staging_dir(spark, warehouse):
    warehouse.publish("t", spark.range(5))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.publish(
            "t",
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('on purpose'), id) AS id"
            ),
        )
    assert [entry.name for entry in Path(warehouse.root).iterdir()] == ["t"]
    doubled_df = warehouse.publish(
        "t", spark.read.parquet(warehouse.path("t")).selectExpr("id * 2 AS id")
    )
    assert rows(doubled_df, "id") == [0, 2, 4, 6, 8]
    (backup_dir,) = Path(warehouse.path(files.REPLACED_DIR)).iterdir()
    assert rows(spark.read.parquet(str(backup_dir)), "id") == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("write", ["create", "append", "replace_partitions"])
def test_next_write_recovers_replace_interrupted_between_renames(
    spark, tmp_path, warehouse, write
):
    table = warehouse.table("t", "code string, n int", partition_by=["code"])
    table.create(create_literal_df(spark, [("old", 0)], table.schema))
    create_literal_df(spark, [("a", 1)], table.schema).write.partitionBy(
        "code"
    ).parquet(str(tmp_path / "draft"))
    with stopped_at("rxspark.sources.files.set_aside", after=True):
        files.replace_table(spark, str(tmp_path / "draft"), table.path)
    assert not Path(table.path).exists()
    getattr(table, write)(create_literal_df(spark, [("b", 2)], table.schema))
    assert rows(table.read()) == (
        [("a", 1)] if write == "create" else [("a", 1), ("b", 2)]
    )

    Path(table.path).rename(tmp_path / "taken away")
    assert not table.exists()


@contextmanager
def stopped_after_moves(count):
    original_moves = files._moves

    def interrupt_moves(*args):
        yield from islice(original_moves(*args), count)
        raise KeyboardInterrupt

    with mock.patch.object(files, "_moves", interrupt_moves), pytest.raises(
        KeyboardInterrupt
    ):
        yield


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_partition_swap_is_recovered_on_write_not_on_read(
    spark, warehouse, caplog, moves
):
    table = warehouse.table("t", "code string, n int", partition_by=["code"])
    table.create(
        create_literal_df(spark, [("a: 1/2%", 0), ("b", 0), ("c", 0)], table.schema)
    )
    with stopped_after_moves(moves):
        table.replace_partitions(
            create_literal_df(spark, [("a: 1/2%", 1), ("d", 1)], table.schema), ["b"]
        )
    table.read()
    assert "may lack a partition" in caplog.text and files.is_swap_in_progress(
        spark, table.path
    )

    table.append(create_literal_df(spark, [("b", 2)], table.schema))
    assert rows(table.read()) == [("a: 1/2%", 1), ("b", 2), ("c", 0), ("d", 1)]
    (backup_dir,) = Path(warehouse.path(files.REPLACED_DIR)).iterdir()
    assert rows(spark.read.parquet(str(backup_dir)), "code", "n") == [
        ("a: 1/2%", 0),
        ("b", 0),
    ]


def test_repeatedly_interrupted_upsert_preserves_other_keys_in_affected_buckets(
    spark, warehouse
):
    table = warehouse.keyed_table("t", "key bigint, value bigint", ["key"])
    table.upsert(spark.range(200).selectExpr("id AS key", "0L AS value"))
    updates_df = spark.range(5).selectExpr("id AS key", "1L AS value")
    for move_count in (1, 2):
        with stopped_after_moves(move_count):
            table.upsert(updates_df)
    table.upsert(updates_df)
    assert rows(table.read()) == [(key, int(key < 5)) for key in range(200)]


def test_staged_append_is_idempotent_after_interruption(spark, tmp_path, warehouse):
    table = warehouse.table("t", "code string, n int", partition_by=["code"])
    table.create(create_literal_df(spark, [("a", 0), ("b", 0)], table.schema))

    def append_batch():
        batch_df = create_literal_df(
            spark, [("a", 1), ("b", 1), ("c", 1)], table.schema
        )
        table.append_once(lambda: batch_df, str(tmp_path / "staging"), replacing=["a"])

    with stopped_at("rxspark.sources.files.set_aside", after=True):
        append_batch()
    for _ in range(2):
        append_batch()
        assert rows(table.read()) == [("a", 1), ("b", 0), ("b", 1), ("c", 1)]


def test_refresh_recomputes_only_changed_source_partitions(spark, warehouse):
    schema = "month date, kind string, n bigint"
    source = warehouse.monthly_table("source", schema)
    derived = warehouse.monthly_table("derived", schema, ["kind"])

    def refresh():
        return derived.refresh(
            source, lambda df: df.groupBy("month", "kind").agg(F.sum("n").alias("n"))
        )

    source.replace(
        create_literal_df(
            spark,
            [(m, k, 1) for m in (JANUARY, FEBRUARY, MARCH) for k in "aab"],
            schema,
        )
    )
    assert refresh() == [JANUARY, FEBRUARY, MARCH]
    january_files = list_data_files(f"{derived.path}/month={JANUARY}")
    source.replace_months(
        create_literal_df(spark, [(FEBRUARY, "a", 9)], schema), [FEBRUARY, MARCH]
    )
    assert refresh() == [FEBRUARY, MARCH]
    for file in Path(source.path).rglob("*"):
        os.utime(file, (4e9, 4e9))
    assert refresh() == []
    assert rows(derived.read()) == [
        (JANUARY, "a", 2),
        (JANUARY, "b", 1),
        (FEBRUARY, "a", 9),
    ]
    assert list_data_files(f"{derived.path}/month={JANUARY}") == january_files


def test_lookup_is_broadcast_only_below_size_threshold(spark, like_a_cluster):
    def get_physical_plan(max_bytes):
        joined_df = spark.range(1000).join(
            runtime.broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_physical_plan(10_000)
    assert "Broadcast" not in get_physical_plan(100)


def make_session_stub(master, checkpoint_dir):
    checkpoint_calls = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_calls.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={runtime.CHECKPOINT_SETTING: checkpoint_dir}
        ),
        checkpoint_calls,
    )


def test_cluster_requires_shared_checkpoint_dir():
    session, checkpoint_calls = make_session_stub("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_dir(session).startswith(
        "hdfs:///shared/rxspark-"
    ) and checkpoint_calls == ["hdfs:///shared/"]
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_dir(make_session_stub(master, None)[0])
    assert Path(runtime.get_shared_dir(make_session_stub("local[2]", None)[0])).is_dir()


@pytest.mark.parametrize("block_bytes", [3, zips.BLOCK_BYTES])
def test_zip_members_are_unpacked_line_by_line(spark, block_bytes):
    contents = {
        "a": "é\r\n\r\nx\ry\n\n".encode(),
        "b": b"no end\r",
        "empty": b"",
        "c": b"\n",
        "skipped": b"x",
    }
    archive_rows = [(1, make_zip(contents), ["a", "b", "empty", "c"])]
    archives_df = create_literal_df(
        spark, archive_rows, "id int, payload binary, members array<string>"
    )
    lines_df = zips.unpack_lines(archives_df, block_bytes)
    assert rows(lines_df, "member", "line_no", "line") == [
        ("a", 1, "é"),
        ("a", 2, ""),
        ("a", 3, "x\ry"),
        ("a", 4, ""),
        ("b", 1, "no end\r"),
        ("c", 1, ""),
    ]


def test_corrupt_archives_have_null_members(spark):
    valid_zip = make_zip({"a": b"content"})
    # Simulate corruption with a truncated archive and one with a checksum mismatch.
    payloads = [
        valid_zip,
        valid_zip[:40],
        valid_zip.replace(b"content", b"cOntent"),
        b"",
        None,
    ]
    archives_df = create_literal_df(
        spark, list(enumerate(payloads)), "id int, payload binary"
    )
    actual = [
        members
        for _, members in rows(archives_df.select("id", zips.members("payload")))
    ]
    assert actual == [
        [("a", 7, hashlib.sha256(b"content").hexdigest())],
        None,
        None,
        None,
        None,
    ]


def test_malformed_html_is_parsed_like_a_browser():
    page = parse_html(
        "<UL><li ID=a>1<!-- x -->2<ul><li>3</ul><li><p>4<br>5<p>&pound;<div>6</b>7<script>a<b</script>"
    )
    assert [item.text for item in page.findall("ul/li")] == ["12", None]
    assert page.find(".//*[@id='a']/ul/li").text == "3"
    assert [(child.tag, child.text) for child in page.findall("ul/li")[1]] == [
        ("p", "4"),
        ("p", "£"),
        ("div", "6"),
    ]
    assert page.find(".//b") is None

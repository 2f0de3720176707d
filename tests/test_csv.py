"""Tests for CSV ingestion and export. All malformed files and edge-case strings are synthetic."""

import logging
from collections import defaultdict

import pytest

from panelmend.plans import inputs
from panelmend.plans.cleaning import export_cleaned_csv
from panelmend.plans.deliveries import (
    clean_credit_files,
    clean_delivery_by_file,
    load_credit_files,
)
from panelmend.plans.schema import RAW_HEADERS
from panelmend.sources.csv_folder import CsvFolder
from panelmend.sources.line_archive import restore_files
from panelmend.sources.scratch import scratch_scope
from panelmend.sources.storage import Location
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    settings,
)
from tests.made_up import HEADER, format_record_line, write_tables

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxPartitionBytes": 700,
}


def create_csv_folder(spark, path, files, headers=None):
    for name, content in files.items():
        (path / name).write_bytes(content.encode())
    return CsvFolder(spark, path, headers or {"a": "A", "b": "B"})


def test_validation_assigns_first_matching_status_to_each_file(spark, tmp_path):
    cases = {
        "swapped.csv": ("B,A\n1,2\n1,2", "accepted", 2, 2, ""),
        "indexed.csv": ('\ufeff"",A,B\r\n0,1,2\r\n\r\n', "accepted", 2, 1, ""),
        "no records.csv": ("Unnamed: 0,A,B\n", "accepted", 2, 0, ""),
        "late index.csv": ("A,B,\n", "wrong_count", 3, 0, ""),
        "semicolons.csv": ("A;B\n1;2\n", "wrong_count", 1, 1, "A, B"),
        "misspelt.csv": ("A,b\n", "missing_columns", 2, 0, "B"),
        "open quote.csv": ('A\n"1\n', "unreadable", None, None, None),
        "too wide.csv": ("A,B\n1,2,\n", "unreadable", None, None, None),
        "empty.csv": ("", "unreadable", None, None, None),
        "notes.CSV": ("A,B\n", "ignored", None, None, None),
    }
    (tmp_path / "folder.csv").mkdir()
    folder = create_csv_folder(
        spark, tmp_path, {name: case[0] for name, case in cases.items()}
    )
    expected = [(name, *case[1:]) for name, case in cases.items()]
    assert_same_rows(folder.validate(), expected)
    assert_same_rows(folder.load().files, expected)


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    files = {
        "x.csv": 'A,B\n 1 ,"a,""b"""\n\nshort\n"NA",none\n',
        "y.csv": ",B,A\n0,b,a\n",
        "bad.csv": "A,C\n1,2\n",
    }
    expected = [
        ("x.csv", 1, " 1 ", 'a,"b"'),
        ("x.csv", 2, "short", None),
        ("x.csv", 3, None, "none"),
        ("y.csv", 1, "a", "b"),
    ]
    assert_same_rows(create_csv_folder(spark, tmp_path, files).load().records, expected)


def test_single_file_path_loads_only_that_file(spark, tmp_path):
    create_csv_folder(
        spark, tmp_path, {"chosen one.csv": "B,A\n2,1\n", "other.csv": "A,B\n3,4\n"}
    )
    delivery = CsvFolder(
        spark, tmp_path / "chosen one.csv", {"a": "A", "b": "B"}
    ).load()
    assert_same_rows(delivery.files, [("chosen one.csv", "accepted", 2, 1, "")])
    assert_same_rows(delivery.records, [("chosen one.csv", 1, "1", "2")])


def test_hidden_and_special_character_files_are_read_without_modification(
    spark, tmp_path
):
    files = {
        name: f"A,B\n{name},2\n"
        for name in ("_first.csv", ".second.csv", "12:30.csv", "_50%25 [é]${x}#?*.csv")
    }
    with scratch_scope():
        records_df = create_csv_folder(spark, tmp_path, files).load().records
        assert_same_rows(records_df, [(name, 1, name, "2") for name in files])
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == files


def test_placeholder_only_file_loads_and_cleans_to_nulls(spark, tmp_path):
    folder = create_csv_folder(
        spark,
        tmp_path,
        {"blank.csv": f",{HEADER}\r\n{','.join(['####'] * 29)}\r\n"},
        RAW_HEADERS,
    )
    assert_same_rows(folder.validate(), [("blank.csv", "accepted", 28, 1, "")])
    cleaned_df = clean_delivery_by_file(spark, tmp_path)
    assert_same_rows(
        cleaned_df.select("id", "age", "annual_income"), [("####", None, None)]
    )


def test_missing_folder_and_folder_without_csv_files_are_reported(
    spark, tmp_path, caplog
):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        CsvFolder(spark, tmp_path / "absent", RAW_HEADERS)
    folder = create_csv_folder(spark, tmp_path, {"notes.txt": "A,B\n"})
    assert_same_rows(folder.validate(), [("notes.txt", "ignored", None, None, None)])
    assert "holds no .csv files" in caplog.text
    with pytest.raises(FileNotFoundError, match=r"holds no \.csv files"):
        folder.load()


def test_multi_split_load_numbers_records_and_logs_summary(
    spark, hostile_tables, tmp_path, caplog
):
    with settings(spark, MANY_PARTITIONS_CONF), caplog.at_level(
        logging.INFO, "panelmend"
    ):
        load_credit_files(spark, hostile_tables, tmp_path)
        loaded_df = load_credit_files(spark, hostile_tables, tmp_path)
    assert_matches_sql(loaded_df, "load_credit_files", hostile_tables)
    assert (
        "Refused doubled.csv (missing_columns): it lacks the columns ID"
        in caplog.messages
    )
    assert f"Read {loaded_df.count()} rows and 28 columns" in caplog.messages


def test_record_numbers_are_stable_when_split_size_changes_between_scans(
    spark, tmp_path
):
    content = "A,B\n" + "".join(f"{record_no},x\n\n" for record_no in range(1, 2_001))
    folder = create_csv_folder(
        spark, tmp_path, {"plain.csv": content, "_hidden.csv": content}
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        records_df = folder.load().records
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3_000,
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        expected = [
            (name, n, str(n), "x")
            for name in ("plain.csv", "_hidden.csv")
            for n in range(1, 2_001)
        ]
        assert_same_rows(records_df, expected)


@pytest.mark.parametrize("file_system", ["mount", "hdfs", "object store"])
def test_archived_lines_are_restored_byte_for_byte(
    spark, hostile_tables, tmp_path, monkeypatch, file_system
):
    monkeypatch.setattr(Location, "is_mounted", lambda _: file_system == "mount")
    monkeypatch.setattr(
        Location, "can_concatenate", lambda _: file_system != "object store"
    )
    lines_df = inputs.credit_file_lines(spark, hostile_tables)
    expected = defaultdict(bytes)
    for name, _, text in sorted(lines_df.collect()):
        expected[name] += f"{text}\n".encode()
    with settings(spark, MANY_PARTITIONS_CONF):
        restore_files(lines_df, tmp_path)
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == expected


def test_reloading_a_file_overwrites_only_its_rows(spark, tmp_path):
    def write_and_clean(folder, ages_by_file):
        (tmp_path / folder).mkdir()
        for name, ages in ages_by_file.items():
            lines = [
                HEADER,
                *(format_record_line(customer_id="C", age=age) for age in ages),
            ]
            (tmp_path / folder / name).write_text("\n".join(lines))
        return clean_delivery_by_file(
            spark, tmp_path / folder, tmp_path / "out"
        ).select("file_name", "age")

    write_and_clean("first", {"a.csv": ["30", "NA"], "b.csv": ["NA", "NA"]})
    assert_same_rows(
        write_and_clean("second", {"b.csv": ["50"]}),
        [("a.csv", 30), ("a.csv", 30), ("b.csv", 50)],
    )
    (tmp_path / "a.csv").write_text(f'{HEADER}\n"unclosed')
    after_rejection_df = clean_delivery_by_file(
        spark, tmp_path / "a.csv", tmp_path / "out"
    )
    assert_same_rows(after_rejection_df.select("file_name", "age"), [("b.csv", 50)])


def test_full_reload_drops_rows_of_removed_files(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        lines = [
            {"file_name": name, "line_no": n, "line_text": text}
            for n, text in enumerate([HEADER, "0x1"])
        ]
        cleaned_df = clean_credit_files(
            spark,
            write_tables(tmp_path / name, credit_file_lines=lines),
            tmp_path / "out",
        )
        assert_same_rows(cleaned_df.select("file_name", "id"), [(name, "0x1")])


def test_export_overwrites_previous_export(
    spark, small_tables, hostile_tables, tmp_path
):
    export_cleaned_csv(spark, small_tables, tmp_path)
    export_cleaned_csv(spark, hostile_tables, tmp_path)
    retained_columns = [
        name
        for name in HEADER.split(",")
        if name not in ("Month", "Name", "SSN", "Type_of_Loan", "Credit_Score")
    ]
    header = ",".join(
        [
            *retained_columns,
            *(f"Last_Loan_{slot}" for slot in range(9, 0, -1)),
            "Credit_Score",
        ]
    )
    records = read_csv_records(tmp_path / "exports" / "cleaned_csv", header)
    assert len(records) == inputs.credit_records(spark, hostile_tables).count()

"""Tests for ingesting CSV files from disk. All records, including the corrupt ones, are synthetic."""

import csv
import gzip
import random
from datetime import date

import pytest

from tests.odd_tables import EXPORTS
from tests.support import sort_rows, collect_sorted_rows, write_exports
from tillmart.plans.staging import FILE_LOG, stage_csv, staging_table
from tillmart.schema import SALES_RAW
from tillmart.sources import csv_exports
from tillmart.sources.csv_exports import EXPORT_LINES, Exports
from tillmart.sources.warehouse import open_tables

HEADER = "Row ID,Order Date,Ship Date,City"


def collect_accepted_records(
    exports: Exports, *columns: str, dates: str = "month_first"
) -> list[tuple]:
    return collect_sorted_rows(
        exports.accepted_records(exports.verdicts(), dates), *columns
    )


def test_csv_files_and_archived_lines_parse_identically(spark, tmp_path, odd_dir):
    file_exports = Exports.at(spark, write_exports(tmp_path, EXPORTS))
    archived_exports = Exports.from_archive(
        open_tables(spark, odd_dir).read(EXPORT_LINES)
    )
    columns = ("file_name", "status", "record_count", "bad_records")
    assert collect_sorted_rows(
        file_exports.verdicts(), *columns
    ) == collect_sorted_rows(archived_exports.verdicts(), *columns)
    assert collect_accepted_records(file_exports) == collect_accepted_records(
        archived_exports
    )


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_special_characters_round_trip_across_splits(
    spark, tmp_path, settings, quoting, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "900"})
    rng, fragments = random.Random(1), [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "é",
        "\U0001f600",
        "x",
    ]
    records = [
        (n, *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(2)))
        for n in range(300)
    ]
    with (tmp_path / "awkward.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=quoting, lineterminator=line_end)
        writer.writerow(["City", "Order Date", "Row ID", "Ship Date", "Product Name"])
        writer.writerows(
            [city, "", row_id, "", product_name]
            for row_id, city, product_name in records
        )

    exports = Exports.at(spark, str(tmp_path))
    assert exports.splits.count() > 5
    assert (
        collect_accepted_records(exports, "row_id", "city", "product_name") == records
    )


def test_reports_first_invalid_line_number_across_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    csv_lines = [
        HEADER,
        *(
            f"{'x' if line_no in (217, 290) else line_no},,,Lee"
            for line_no in range(2, 301)
        ),
    ]
    verdicts_df = Exports.at(
        spark, write_exports(tmp_path, {"long.csv": csv_lines})
    ).verdicts()
    assert collect_sorted_rows(verdicts_df.drop("path")) == [
        ("long.csv", "bad_row_id", 299, 2, 217)
    ]


def test_accepts_bom_and_gzip_and_rejects_malformed_files(spark, tmp_path):
    text = f"{HEADER}\r\n1,,,Évora"
    (tmp_path / "marked.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "latin.csv").write_bytes(text.encode("latin-1"))
    (tmp_path / "cut_off.csv").write_text(f'{HEADER}\n1,,,Lee\n2,,,"Le')

    exports = Exports.at(spark, str(tmp_path))
    rejected_df = exports.verdicts().filter("status != 'accepted'")
    assert collect_sorted_rows(rejected_df, "file_name", "status") == [
        ("cut_off.csv", "open_quote"),
        ("latin.csv", "bad_encoding"),
    ]
    assert collect_accepted_records(exports, "file_name", "city") == [
        ("marked.csv", "Évora"),
        ("packed.csv.gz", "Évora"),
    ]


def test_multipart_export_is_accepted_or_rejected_atomically(spark, tmp_path):
    write_exports(
        tmp_path / "file_name=good.csv",
        {"a": [HEADER, "1"], "b": ["Ship Date,Order Date,Row ID", ",,2"]},
    )
    write_exports(
        tmp_path / "file_name=bad.csv", {"a": [HEADER, "3"], "b": [HEADER, "x"]}
    )
    assert collect_accepted_records(
        Exports.at(spark, str(tmp_path)), "file_name", "row_id"
    ) == [("good.csv", 1), ("good.csv", 2)]


def test_date_format_is_configured_or_detected_per_file(spark, tmp_path):
    files = {
        "day.csv": [HEADER, "1,3/4/2025,30/4/2025"],
        "unclear.csv": [HEADER, "2,3/4/2025"],
    }
    exports = Exports.at(spark, write_exports(tmp_path, files))
    march, april = date(2025, 3, 4), date(2025, 4, 3)
    assert collect_accepted_records(exports, "row_id", "order_date") == [
        (1, march),
        (2, march),
    ]
    assert collect_accepted_records(
        exports, "row_id", "order_date", dates="day_first"
    ) == [(1, april), (2, april)]
    assert collect_accepted_records(
        exports, "row_id", "order_date", dates="detect"
    ) == [(1, april), (2, march)]
    with pytest.raises(ValueError, match="year_first"):
        collect_accepted_records(exports, dates="year_first")


def test_staging_appends_and_reports_rejected_files(store, tmp_path, caplog):
    csv_dir = write_exports(
        tmp_path / "csv",
        {"good.csv": [HEADER, "1", "1"], "bad.csv": [HEADER, "2", "x"]},
    )
    load_dates = date(2025, 1, 1), date(2025, 1, 2)
    assert [
        stage_csv(store, csv_dir, "january", load_date) for load_date in load_dates
    ] == [2, 4]

    snapshot = store.current()
    assert SALES_RAW not in snapshot
    staged_rows = collect_sorted_rows(
        snapshot.read(staging_table("january")), "file_name", "load_date"
    )
    assert staged_rows == sort_rows(
        [("good.csv", load_date) for load_date in load_dates] * 2
    )
    assert (
        collect_sorted_rows(snapshot.read(FILE_LOG), "status")
        == [("accepted",)] * 2 + [("bad_row_id",)] * 2
    )
    assert "rejected bad.csv: bad_row_id, first at line 3" in caplog.text


def test_loads_long_multiline_field_and_skips_reassembly_for_clean_files(
    spark, tmp_path, monkeypatch
):
    original_join = csv_exports._join_quoted_breaks
    reassembled_files = set()

    def spy_join_quoted_breaks(raw_df, splits_df):
        reassembled_files.update(
            part.rpartition("/")[2]
            for (part,) in collect_sorted_rows(raw_df.select("part").distinct())
        )
        return original_join(raw_df, splits_df)

    monkeypatch.setattr(csv_exports, "_join_quoted_breaks", spy_join_quoted_breaks)
    long_field = "line\n" * 12_000
    files = {
        "long.csv": [HEADER, '1,,,19" Monitor', f'2,,,"{long_field}"'],
        "clean.csv": [HEADER, '3,,,"Lee"'],
    }
    exports = Exports.at(spark, write_exports(tmp_path, files))
    assert collect_accepted_records(exports, "row_id", "city") == [
        (1, '19" Monitor'),
        (2, long_field),
        (3, "Lee"),
    ]
    assert reassembled_files == {"long.csv"}


def test_hidden_and_empty_files_are_reported(store, tmp_path, caplog):
    files = {
        "_jan.csv": [HEADER, "1"],
        "empty.csv": [],
        "good.csv": [HEADER, "2"],
        "_SUCCESS": [],
    }
    assert stage_csv(store, write_exports(tmp_path / "csv", files)) == 1
    assert collect_sorted_rows(
        store.current().read(FILE_LOG), "file_name", "status"
    ) == [
        ("_jan.csv", "hidden_name"),
        ("empty.csv", "bad_header"),
        ("good.csv", "accepted"),
    ]
    assert "rejected _jan.csv: hidden_name" in caplog.text

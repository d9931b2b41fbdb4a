import csv
import io
import math
import random

import pytest

from flightops.sources.landing import land_missing_years
from tests.build import write_raw_csv

FILE_NAMES = ("2024/2024_1.csv", "2024/2024 2 (100%).csv", "2025/2025_1.csv")


@pytest.fixture
def folders(tmp_path):
    for name in FILE_NAMES:
        write_raw_csv(
            tmp_path / "new files" / name, dict(origincityname=f"Zürich {name}")
        )
    return tmp_path / "new files", tmp_path / "raw zone"


def test_lands_only_missing_years_and_preserves_file_contents(spark, folders):
    source_dir, raw_zone = folders
    original_contents = {name: (source_dir / name).read_bytes() for name in FILE_NAMES}
    assert land_missing_years(spark, str(source_dir), str(raw_zone), ["2024"]) == [
        "2024"
    ]
    write_raw_csv(source_dir / FILE_NAMES[0], dict(origin="NEW"))
    assert land_missing_years(spark, str(source_dir), str(raw_zone)) == ["2025"]
    assert land_missing_years(spark, str(source_dir), str(raw_zone)) == []
    assert {
        name: (raw_zone / name).read_bytes() for name in FILE_NAMES
    } == original_contents


def test_year_without_files_is_not_marked_as_landed(spark, folders):
    source_dir, raw_zone = folders
    (source_dir / "2026").mkdir()
    assert land_missing_years(spark, str(source_dir), str(raw_zone)) == ["2024", "2025"]
    write_raw_csv(source_dir / "2026/2026_1.csv", {})
    assert land_missing_years(spark, str(source_dir), str(raw_zone)) == ["2026"]


def test_missing_source_dir_or_year_raises(spark, folders):
    source_dir, raw_zone = folders
    with pytest.raises(FileNotFoundError):
        land_missing_years(spark, str(source_dir / "elsewhere"), str(raw_zone))
    with pytest.raises(FileNotFoundError):
        land_missing_years(spark, str(source_dir), str(raw_zone), ["1999"])


@pytest.mark.parametrize("part_bytes", [23, 150])
def test_csv_is_never_split_inside_quoted_field(spark, tmp_path, part_bytes):
    # Adversarial input: quoted text that looks like records, stray and escaped quotes, and long runs without quotes.
    fields = [
        "x",
        "",
        '5" tall',
        '""',
        '"a,""b"""',
        '"\n"',
        '"1,2\n3,4\r\n5,6\n"',
        '",\n"",""\n,"',
    ]
    rng = random.Random(1)
    header = '"first\nfield",second\n'
    records = [",".join(rng.choices(fields, k=2)) + "\n" for _ in range(40)]
    records[20:20] = ["1,2\n" * 50, '"' + "1,2\n" * 50 + '",x\n']
    body = "".join(records).removesuffix("\n")
    (tmp_path / "delivery/2024").mkdir(parents=True)
    (tmp_path / "delivery/2024/2024_1.csv").write_bytes((header + body).encode())
    land_missing_years(
        spark,
        str(tmp_path / "delivery"),
        str(tmp_path / "zone"),
        None,
        True,
        part_bytes,
    )

    def parse_csv(text):
        return list(csv.reader(io.StringIO(text, newline="")))

    part_files = sorted((tmp_path / "zone/2024/2024_1.csv").iterdir())
    parts = [file.read_bytes().decode().removeprefix(header) for file in part_files]
    assert "".join(parts) == body and sum(map(bool, parts)) > 4
    assert [record for part in parts for record in parse_csv(part)] == parse_csv(body)

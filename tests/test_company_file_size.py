"""Tests that company files are written as standard gzip-compressed JSON Lines."""

import gzip
import json
from pathlib import Path

from firmfold.plans.company_files import read_company_file, write_company_files
from tests.support import make_candidate, frame


def test_company_files_are_compressed_and_readable(spark, output):
    candidates_df = frame(
        spark,
        "candidate_rows",
        [make_candidate(i, "1", f"value {i}") for i in range(2000)],
    )
    folder = write_company_files(candidates_df, output)
    compressed_parts = [
        file.read_bytes() for file in Path(output).rglob("part-*.json.gz")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert sorted(
        json.loads(line)["row_id"] for line in decompressed.splitlines()
    ) == list(range(2000))
    assert 5 * sum(map(len, compressed_parts)) < len(decompressed)
    assert read_company_file(folder, "Acme.json").count() == 2000

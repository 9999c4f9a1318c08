"""The archive CSV read in blocks, against the reader that takes whole files."""

import csv
import io
import random

import pytest

from orgpulse.schemas import ARCHIVE_COLUMNS
from orgpulse.sources.archive_csv import read_archive_csv

# Made-up field values with everything that makes records hard to find.
VALUES = ["", " ", "a", 'say "hi"', '"', '""', "two\nlines", "\n", "\n\n", "a,b", ",", "back\\", "\\\"", "\U0001F600é", "x\r\ny",
          '"\n"', "id,title\n1,2", " padded ", "word " * 40]


def write_files(folder, rng, line_end, quoting, records=(60, 1, 0, 25)):
    """Random files of different sizes; returns the records of all of them."""
    rows = []
    for number, count in enumerate(records):
        text = io.StringIO(newline="")
        out = csv.writer(text, lineterminator=line_end, quoting=quoting)
        out.writerow(reversed(ARCHIVE_COLUMNS))
        for k in range(count):
            row = [rng.choice(VALUES) for _ in ARCHIVE_COLUMNS[1:]] + [f"{number}-{k}"]
            out.writerow(row)
            rows.append((*reversed(row), k + 1))
            if rng.random() < 0.1:
                text.write(line_end)
        (folder / f"part{number}.csv").write_bytes(text.getvalue().encode("utf-8"))
    return rows


def as_rows(df):
    return sorted(tuple(v or "" for v in r) for r in df.collect())


@pytest.mark.parametrize("block_bytes", [37, 500, 1 << 27])
@pytest.mark.parametrize("line_end,quoting", [("\n", csv.QUOTE_ALL), ("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)])
def test_blocks_give_what_was_written(spark, tmp_path, block_bytes, line_end, quoting):
    rows = write_files(tmp_path, random.Random(block_bytes), line_end, quoting)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = as_rows(read_archive_csv(spark, str(tmp_path)))
        if block_bytes == 500:
            assert spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted(rows)
    if line_end == "\n":  # the other reader turns CR LF inside fields into LF where lines end so
        assert got == as_rows(read_archive_csv(spark, str(tmp_path), whole_files=True))

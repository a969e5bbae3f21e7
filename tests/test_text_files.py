import os

import pytest

from kestrel.plans import files
from kestrel.sources.text_files import read_text_lines

NAMES = ["plain.txt", "a+b c%20d.txt", "day 1/ü+.txt"]


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_file_names_are_kept(spark, scratch, prefix):
    folder = os.path.join(scratch, "in + out")
    for name in NAMES:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(name + "\nsecond\n")
    expected = sorted((n, i, v) for n in NAMES for i, v in ((1, n), (2, "second")))
    assert sorted(map(tuple, read_text_lines(spark, prefix + folder).collect())) == expected
    out = os.path.join(scratch, "lines")
    files.run_text_stream(spark, prefix + folder, out, os.path.join(scratch, "ck"))
    assert sorted(map(tuple, files.streamed_lines(spark, out).collect())) == expected


def test_files_read_in_several_splits_keep_their_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    expected = []
    for name, n in (("long.txt", 3000), ("short.txt", 2)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.writelines(f"line {i} of {name}\n" for i in range(1, n + 1))
        expected += [(name, i, f"line {i} of {name}") for i in range(1, n + 1)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert sorted(map(tuple, read_text_lines(spark, folder).collect())) == sorted(expected)
        assert sorted(map(tuple, files.source_text_stream(spark, folder).collect())) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

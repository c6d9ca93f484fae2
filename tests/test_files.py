import os
import re

import pytest
from pyspark.sql import functions as F

from moodwire.sources.files import name_pattern, read_files


@pytest.mark.parametrize("glob, names, others", [
    ("*.json", ["a.json", "_a.json", "a b.json", "a\nb.json"], [".a.json", "a.jsonl", "ajson"]),
    ("{a,b?}-[0-9][^x]", ["a-1y", "bc-2z"], ["b-1y", "a-1x", "a,b-1y"]),
    (r"\*,a(1)", ["*,a(1)"], ["b,a(1)"]), (".*", [".crc"], ["crc"]), ("[!a]*", ["b"], ["a", ".b"])])
def test_name_pattern(glob, names, others):
    assert [n for n in [*names, *others] if name_pattern(glob).fullmatch(n)] == names


def test_rows_equal_those_of_the_text_reader(spark, work_dir):
    folders = ["team=A b%20", "team=\u00e9#+;", "_other", "empty"]
    for i, folder in enumerate(folders):
        os.makedirs(f"{work_dir}/{folder}/deep")
        for name in ("x.json", "_y.json", "z 1&.json", "w.txt", ".h.json") if folder != "empty" else ():
            with open(f"{work_dir}/{folder}/{name}", "wb") as file:
                file.write(f"{folder} {name} \u00e9\r\n".encode() + bytes([0xFF] * i))
    got = {r.path: (r.body, r.modified) for r in read_files(spark, f"{work_dir}/*/*.json").select(
        "path", F.hex("body").alias("body"), "modified").collect()}
    known = spark.read.text(f"{work_dir}/*/*.json", wholetext=True).select(
        "_metadata.file_path", F.hex("value"), F.date_trunc("millisecond", "_metadata.file_modification_time")).collect()
    assert len(known) == 6 and all(got[p] == (body, at) for p, body, at in known)
    assert len(got) == 9 and sum(re.search("/_y.json$", p) is not None for p in got) == 3
    assert read_files(spark, f"{work_dir}/{folders[0]}").count() == 4
    assert read_files(spark, f"{work_dir}/{folders[0]}/x.json").count() == 1
    assert read_files(spark, f"{work_dir}/none/*").count() == 0

import json
import os
import tempfile

import pytest
from pyspark.sql import types as T

from tessera.plans import accidents as A
from tessera.sources import files
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_accident_csv_round_trip_matches_sql(spark, data_root, which):
    d = os.path.join(data_root, which)
    assert_matches(A.accident_csv_round_trip(spark, d), d, A.ACCIDENT_CSV_ROUND_TRIP_SQL)


def test_sentinel_csv_with_bom_and_extra_markers(spark):
    folder = tempfile.mkdtemp(prefix="tessera-files-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:  # made-up rows, written with a byte-order mark
        fh.write("id,code,name\n1,-1,a\n2,,NA\n3,7,\n")
    df = files.read_sentinel_csv(spark, path, sentinels=("-1", "NA"))
    assert df.columns == ["id", "code", "name"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, None, "a"), (2, None, None), (3, 7, None)]


def test_line_corpus_numbers_lines_per_file_and_skips(spark):
    folder = tempfile.mkdtemp(prefix="tessera-lines-")
    paths = []
    for name, lines in (("a.txt", ["x1", "x2", "x3"]), ("b.txt", ["y1", "", "y3"])):
        p = os.path.join(folder, name)
        with open(p, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        paths.append(p)
    got = sorted((os.path.basename(r.file), r.line_no, r.text) for r in files.read_line_corpus(spark, paths, 1).collect())
    assert got == [("a.txt", 2, "x2"), ("a.txt", 3, "x3"), ("b.txt", 2, ""), ("b.txt", 3, "y3")]


def test_json_documents_and_codebook_folder(spark):
    folder = tempfile.mkdtemp(prefix="tessera-json-")
    recs, mapping = os.path.join(folder, "recs.json"), os.path.join(folder, "map.json")
    with open(recs, "w") as fh:
        json.dump([{"code": "A-1", "population": 10}, {"code": "A-2", "population": 20}], fh, indent=2)
    with open(mapping, "w") as fh:
        json.dump({"A-1": 0.5, "A-2": 1.5}, fh, indent=2)
    assert sorted((r.code, r.population) for r in files.read_json_records(spark, recs).collect()) == [
        ("A-1", 10), ("A-2", 20)]
    assert sorted(tuple(r) for r in files.read_json_mapping(spark, mapping).collect()) == [("A-1", 0.5), ("A-2", 1.5)]
    book = os.path.join(folder, "book")
    os.makedirs(book)
    for var, rows in (("road_type", [(1, "Roundabout "), (2, "One way")]), ("speed_limit", [(30, "30 mph")])):
        with open(os.path.join(book, f"{var}.csv"), "w") as fh:
            fh.write("code,label\n" + "".join(f"{c},{lab}\n" for c, lab in rows))
    got = sorted(tuple(r) for r in files.read_codebook(spark, book).collect())
    assert got == [("road_type", 1, "Roundabout "), ("road_type", 2, "One way"), ("speed_limit", 30, "30 mph")]


def test_codebook_labels_stay_unchanged_in_variable_folders(spark):
    folder = tempfile.mkdtemp(prefix="tessera-book-")
    labels = [" two\tparts ", 'say "yes"', "line\none", "line\r\ntwo", "", "back\\slash", "ABC", "abc"]  # made up
    for variable in ("01", "road type"):
        os.makedirs(os.path.join(folder, f"variable={variable}"))
        with open(os.path.join(folder, f"variable={variable}", "part.csv"), "w", newline="") as fh:
            fh.write("code\tlabel\n" + "".join(f'{k}\t"{x.replace(chr(34), chr(34) * 2)}"\n' for k, x in enumerate(labels)))
    got = sorted(tuple(r) for r in files.read_codebook(spark, folder, sep="\t").collect())
    assert got == [(v, k, x) for v in ("01", "road type") for k, x in enumerate(labels)]


def _write_lines(root, name, lines, parts=1):
    folder = os.path.join(root, f"name={name}")
    os.makedirs(folder)
    step = -(-len(lines) // parts)
    for k in range(parts):
        with open(os.path.join(folder, f"part-{k:05d}.txt"), "w", newline="") as fh:
            fh.write("".join(x + "\n" for x in lines[k * step:(k + 1) * step]))


def test_parallel_lines_meet_by_number_in_small_blocks(spark):
    texts, labels = tempfile.mkdtemp(prefix="tessera-texts-"), tempfile.mkdtemp(prefix="tessera-labels-")
    odd = [" a, \"b\" ", "", "\u00a0x\\", "tab\tend\t", "é" * 50, ""]  # made up
    a, b = [odd[k % 6] + str(k) * (k % 6 % 5 > 0) for k in range(3000)], ["only", "", ""]
    _write_lines(texts, "a", a, parts=3)
    _write_lines(labels, "a", [str(k) for k in range(3000)])
    _write_lines(texts, "b", b)
    _write_lines(labels, "b", ["1", "", ""])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.name, r.position): (r.text, r.label) for r in files.read_parallel_lines(spark, texts, labels, ["name"]).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {("a", k + 1): (x, str(k)) for k, x in enumerate(a)} | {("b", 1): ("only", "1"), ("b", 2): ("", ""), ("b", 3): ("", "")}


def test_parallel_lines_of_unequal_length_stop_the_load(spark):
    texts, labels = tempfile.mkdtemp(prefix="tessera-texts-"), tempfile.mkdtemp(prefix="tessera-labels-")
    _write_lines(texts, "a", ["x", "y"])
    _write_lines(labels, "a", ["1"])
    with pytest.raises(Exception, match="no partner for line 2 a"):
        files.read_parallel_lines(spark, texts, labels, ["name"]).collect()


def test_appended_files_match_columns_by_header(spark):
    folder = tempfile.mkdtemp(prefix="tessera-append-")
    paths = [os.path.join(folder, n) for n in ("one.tsv", "two.tsv")]
    for path, text in zip(paths, ("day\tplace\tx\n1 \tA\t0.1\n1 \tA\t0.1\n", "x\tday\tplace\nNaN\t2\tb\n\t3\tc\n")):
        with open(path, "w") as fh:
            fh.write(text)
    schema = T.StructType.fromDDL("day string, place string, x double")
    got = [tuple(r) for r in files.read_appended(spark, paths, schema).collect()]
    assert sorted(got, key=str) == [("1 ", "A", 0.1), ("1 ", "A", 0.1), ("2", "b", None), ("3", "c", None)]

import os
import tempfile

from orrery.functions.strings import cell, first_year, hash_key, parse_number, round_half_even_long
from orrery.operators.clean import forward_fill, keep_first
from orrery.sources.files import describe_catalog, read_csv, read_csv_any_encoding, read_sheet_export
from orrery.sources.sinks import replace_table


def test_csv_readers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up export with a byte-order mark and a quoted comma
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8-sig") as f:
        f.write('name,amount\n"Kim, J",1\n')
    df = read_csv(spark, os.path.join(folder, "a.csv"))
    assert df.columns == ["name", "amount"] and df.first().name == "Kim, J"
    s = read_sheet_export(spark, os.path.join(folder, "a.csv"), ["who", "n"], sheet="usage", snapshot_date="2026-06-30")
    assert s.columns[:2] == ["who", "n"] and s.first().sheet == "usage"
    cat = describe_catalog(spark, {"a": df})
    assert [r.column_name for r in cat.collect()] == ["name", "amount"]


def test_csv_files_of_differing_encodings_and_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up exports; the last one is valid in neither encoding
    files = {"a.csv": ("\ufeffname,amount\n\" Kim, \"\"J\"\"\r\nJr \",1\n\"\",\n".encode()),
             "b.csv": "amount,name\n2,김\n3,\"첫줄\n둘째\"\n".encode("cp949"),
             "c.csv": b"name,amount,more\r\nplain,4,x\r\nlast,5,y\r\n", "d.csv": b"name,amount\n\xff\xff,6\n"}
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    rows, unread = read_csv_any_encoding(spark, folder, "name string, amount long")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (' Kim, "J"\r\nJr ', 1, "utf-8"), (None, None, "utf-8"), ("김", 2, "cp949"), ("첫줄\n둘째", 3, "cp949"),
        ("plain", 4, "utf-8"), ("last", 5, "utf-8")], key=str)
    assert [os.path.basename(r["file"]) for r in unread.collect()] == ["d.csv"]


def test_cell_parsing(spark):
    df = spark.createDataFrame([(" 2,425 ", "19.0", "2017 (moved 2019)", " - "), ("45.3%", "19.5", "2017.0", ""),
                                ("x", "-", None, "  a  b ")], "v string, c string, y string, t string")
    r = df.select(parse_number("v").alias("v"), round_half_even_long("c").alias("c"), first_year("y").alias("y"),
                  cell("t").alias("t")).collect()
    assert [tuple(x) for x in r] == [(2425.0, 19, 2017, None), (45.3, 20, 2017, None), (None, None, None, "a b")]


def test_hash_key_keeps_empty_fields_in_place(spark):
    df = spark.createDataFrame([("a", None, "c"), ("a", "", "c")], "x string, y string, z string")
    keys = [r.k for r in df.select(hash_key("STAT_", "x", "y", "z").alias("k")).collect()]
    assert keys[0] == keys[1] and keys[0].startswith("STAT_") and len(keys[0]) == 17


def test_forward_fill_across_blocks(spark):
    rows = [(i, "d1" if i == 0 else ("d2" if i == 9 else None)) for i in range(20)]
    df = spark.createDataFrame(rows, "line long, district string")
    out = {r.line: r.district for r in forward_fill(df, "district", "line", block_size=4).collect()}
    assert [out[i] for i in range(20)] == ["d1"] * 9 + ["d2"] * 11


def test_keep_first_and_replace(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (2, 1, "c")], "k long, o long, v string")
    got = sorted(tuple(r) for r in keep_first(df, ["k"], ["o"]).collect())
    assert got == [(1, 3, "a"), (2, 1, "c")]
    path = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    back, rows, keys = replace_table(df, path, ["k", "o"])
    assert rows == 3 and keys == 3

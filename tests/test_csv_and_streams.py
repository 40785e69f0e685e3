"""CSV reading edge cases, and restartable streams over small files the tests write."""

import csv
import io
import os

from pyspark.sql import functions as F
from tabreg.sources import csv_feed


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_inferred_types_tokens_and_quotes(spark, tmp_path):
    # Made-up file covering missing-value tokens, quoting and a number-like text.
    folder = str(tmp_path / "files")
    _write(
        folder,
        "a.csv",
        'Id,gap,day,note,quoted,code,blank,flag\n1,NA,2020-01-01,None,"x ""q"" y",1d,,True\n2,5,2020-01-02,z,w,2d,,False\n',
    )
    scan = csv_feed.csv_scan(spark, folder)
    types = [(r["column"], r["spark_type"]) for r in scan.schema_table.orderBy("position").collect()]
    assert types == [
        ("Id", "bigint"), ("gap", "double"), ("day", "string"), ("note", "string"),
        ("quoted", "string"), ("code", "string"), ("blank", "double"), ("flag", "boolean"),
    ]
    row = scan.typed.where("Id = 1").first()
    assert row["gap"] is None and row["note"] is None and row["blank"] is None
    assert row["quoted"] == 'x "q" y' and row["flag"] is True


HEADER = ",".join(f.name for f in csv_feed.SALE_FEED_SCHEMA.fields)


def _sale_line(i, price="150000", remarks="plain"):
    return f"{i},20,65,8450,Alderquay,Detached,One Story,Gable,7,2003,856,1710,548,True,2020-02-01,{remarks},{price}"


def test_declared_schema_rejects_and_blank_lines(spark, tmp_path):
    # Made-up export lines, some deliberately broken.
    folder = str(tmp_path / "feed")
    lines = [
        HEADER,
        _sale_line(1),
        _sale_line(2, price=""),  # empty last field is a gap, not a missing field
        _sale_line(3, remarks='"Roof, ""as is"", no offers"'),
        "",
        _sale_line(4, price="12x"),  # not a number
        _sale_line(5) + ",extra",  # one field too many
        "6,20,65",  # too few fields
        _sale_line(7, price="NaN"),
        " " + _sale_line(8).replace("Alderquay", " Alderquay  "),
    ]
    _write(folder, "sales_1.csv", "\n".join(lines) + "\n")
    read = csv_feed.read_feed(spark, folder)
    typed = {r["Id"]: r for r in read.typed.collect() if r["Id"] is not None}
    assert sorted(typed) == [1, 2, 3, 7]
    assert typed[2]["SalePrice"] is None and typed[7]["SalePrice"] is None
    assert typed[3]["Remarks"] == 'Roof, "as is", no offers'
    reasons = sorted(r["reason"] for r in read.rejects.collect())
    assert reasons == ["field_count", "field_count", "type:Id", "type:SalePrice"]


def test_typed_rows_match_python_csv(spark, tmp_path):
    # Made-up export text with quoting, tokens and spaces, checked against Python's csv module.
    folder = str(tmp_path / "feed2")
    rows = [_sale_line(i, price=str(100000 + i), remarks=f'"note {i}, ""q"""') for i in range(1, 40)]
    rows.append(_sale_line(40, price="null"))
    _write(folder, "f.csv", HEADER + "\n" + "\n".join(rows) + "\n")
    got = {r["Id"]: (r["Remarks"], r["SalePrice"]) for r in csv_feed.read_feed(spark, folder).typed.collect()}
    want = {}
    for fields in csv.reader(io.StringIO("\n".join(rows))):
        price = None if fields[16] in csv_feed.NA_TOKENS else float(fields[16])
        want[int(fields[0])] = (fields[15], price)
    assert got == want


def _records(spark, rows):
    return spark.createDataFrame(rows, "Id long, t string, SalePrice long").select(
        "Id", F.to_timestamp_ntz("t").alias("received_at"), "SalePrice"
    )


def test_scan_with_a_given_schema_skips_inference(spark, tmp_path):
    # Made-up two-line file.
    folder = str(tmp_path / "given")
    _write(folder, "g.csv", "a,b\n1,x\nNA,2\n")
    schema = csv_feed.T.StructType([csv_feed.T.StructField("a", csv_feed.T.LongType()), csv_feed.T.StructField("b", csv_feed.T.LongType())])
    scan = csv_feed.csv_scan(spark, folder, schema)
    assert [(r["column"], r["spark_type"]) for r in scan.schema_table.collect()] == [("a", "bigint"), ("b", "bigint")]
    assert sorted(scan.typed.collect(), key=str) == sorted([(1, None), (None, 2)], key=str)

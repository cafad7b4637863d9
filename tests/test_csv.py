"""CSV dialects: exact round trips, missing-value tokens and inferred types."""

from __future__ import annotations

import math

from martlet.sources.csv import MISSING_TOKENS, read_csv, read_csv_exact, write_csv
from martlet.specs import CATALOG_SCHEMA


def test_exact_round_trip_keeps_awkward_text(spark, tmp_root):
    # made-up catalog text with the characters a CSV writer must protect
    rows = [
        (1, 'comma, "quoted" and\nnew line', " padded ", 1.5, None, float("nan"), "", "NA", "null", "Ünïcode 😀"),
        (2, None, "x", None, 0.0, 4.0, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    write_csv(df.repartition(2), f"{tmp_root}/c")
    back = read_csv_exact(spark, f"{tmp_root}/c", CATALOG_SCHEMA)
    got = sorted(back.collect(), key=lambda r: r.product_id)
    assert got[0].title == 'comma, "quoted" and\nnew line' and got[0].category == " padded "
    assert got[0].what_customers_said == "" and got[0].seller_name == "NA" and got[0].videos == "null"
    assert got[0].seller_information == "Ünïcode 😀" and math.isnan(got[0].rating)
    assert got[1].title is None and got[1].what_customers_said is None
    write_csv(back, f"{tmp_root}/d")
    again = read_csv_exact(spark, f"{tmp_root}/d", CATALOG_SCHEMA)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, back.collect()))


def test_token_reader_nulls_tokens_and_keeps_numbers(spark, tmp_root):
    lines = ["id,price,name"]
    for i, t in enumerate(MISSING_TOKENS):
        quoted = f'"{t}"' if i % 2 else t
        lines.append(f"{i},{quoted},{quoted}")
    lines.append('100,2.5,"a ""real"" name"')
    path = f"{tmp_root}/tokens.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]
    rows = {r.id: r for r in df.collect()}
    assert all(rows[i].price is None and rows[i].name is None for i in range(len(MISSING_TOKENS)))
    assert rows[100].price == 2.5 and rows[100].name == 'a "real" name'


def test_declared_schema_reader_maps_tokens(spark, tmp_root):
    df = spark.createDataFrame([(1, "NA", None, float("nan"), None, None, "None", "x", "", "y")], CATALOG_SCHEMA)
    write_csv(df, f"{tmp_root}/c")
    row = read_csv(spark, f"{tmp_root}/c", schema=CATALOG_SCHEMA).first()
    assert row.title is None and row.initial_price is None and row.what_customers_said is None
    assert row.seller_name == "x" and row.videos is None and row.seller_information == "y"

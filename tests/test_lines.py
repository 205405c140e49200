"""Raw CSV line splitting, checked against a plain Python splitter."""

from __future__ import annotations

import os

import pytest

from tillsight.schemas import EVENT_FIELDS
from tillsight.sources.lines import read_event_lines, read_quoted_lines, read_raw_csv


def _plain(line: str) -> list:
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(",")
    return [(parts[i] if i < len(parts) and parts[i] != "" else None) for i in range(len(EVENT_FIELDS))]


def _quoted(line: str):
    """Quote-aware split, or None when a quoted field is followed by text other than a comma."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            if j >= n:
                return None
            j += 1
            if j < n and line[j] != ",":
                return None
            fields.append("".join(buf))
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return [(fields[k] if k < len(fields) and fields[k] != "" else None) for k in range(len(EVENT_FIELDS))]


def _keep(fields) -> bool:
    return fields[0] is not None and fields[0].removeprefix("\ufeff") != "event_id"


def _lines(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "event_lines.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plain_split_matches_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = _lines(spark, data_dir)
    expected = {}
    for r in lines.collect():
        fields = _plain(r["line"])
        if _keep(fields):
            expected[(r["source_file"], r["line_number"])] = fields
    got = {(r[0], r[1]): list(r[2:]) for r in read_event_lines(lines).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quoted_split_matches_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = _lines(spark, data_dir)
    got = {(r[0], r[1]): list(r[2:]) for r in read_quoted_lines(lines).collect()}
    checked = 0
    for r in lines.collect():
        fields = _quoted(r["line"])
        key = (r["source_file"], r["line_number"])
        if fields is None:
            continue
        if _keep(fields):
            assert got.get(key) == fields, key
            checked += 1
        else:
            assert key not in got
    assert checked > 0


def test_quoted_equals_plain_without_quotes(spark):
    # Made-up lines covering quotes, short and long rows, headers and blanks.
    rows = [
        ("f", 1, "\ufeffevent_id,transaction_id"),
        ("f", 2, 'E1,T1,ST,"City, North",P,R,2026-01-01 10:00:00,P1,"Name ""big"", 1 kg",Cat,1,2.00,0,2.00,N,,Cash,Y'),
        ("f", 3, "E2,T2,ST,City,P,R,2026-01-01 10:00:00,P1,Name,Cat,1,2.00,0,2.00,N,,Cash,Y,extra,more\r"),
        ("f", 4, "E3,T3,ST,City,P,R,2026-01-01 10:00:00,P1,Name,Cat,1,2.00,0,2.00,N"),
        ("f", 5, ""),
        ("f", 6, "event_id,transaction_id,store_id"),
        ("f", 7, ",T4,ST"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_number long, line string")
    quoted = {r[1]: list(r[2:]) for r in read_quoted_lines(lines).collect()}
    plain = {r[1]: list(r[2:]) for r in read_event_lines(lines).collect()}
    assert sorted(quoted) == sorted(plain) == [2, 3, 4]
    assert quoted[2][3] == "City, North" and quoted[2][8] == 'Name "big", 1 kg'
    assert plain[2][3] == '"City' and plain[2][4] == ' North"'
    assert quoted[3] == plain[3] and quoted[3][17] == "Y"
    assert quoted[4] == plain[4] and quoted[4][15:] == [None, None, None]


def test_raw_csv_files_split_positionally(spark, scratch_dir):
    # Made-up landed file with a header, a bare comma in a name and a short row.
    path = os.path.join(scratch_dir, "landed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(EVENT_FIELDS) + "\n")
        fh.write("E1,T1,ST,City,P,R,2026-01-01 10:00:00,P1,Nuts, salted,Cat,1,2.00,0,2.00,N,,Cash,Y\n")
        fh.write("E2,T2,ST,City,P,R,2026-01-01 10:00:00,P1,Name,Cat,1,2.00,0,2.00,N\n")
    rows = {r["event_id"]: r for r in read_raw_csv(spark, path).collect()}
    assert sorted(rows) == ["E1", "E2"]
    assert rows["E1"]["product_name"] == "Nuts" and rows["E1"]["category"] == " salted"
    assert rows["E2"]["promotion_id"] is None and rows["E2"]["loyalty_flag"] is None


def test_reference_csvs_drop_headers_and_type_numbers(spark, scratch_dir):
    from tillsight.sources.lines import read_reference_csvs

    # Made-up reference lists.
    files = {
        "stores.csv": "store_id,store_city,province,store_region\nST-A-001,Ayton,North,Central\n",
        "products.csv": "product_id,product_name,category,base_unit_price\nP1,Milk,Dairy,4.5\nP2,Tea,Drinks,n/a\n",
        "promotions.csv": "promotion_id,product_id,promotion_name,start_date,end_date,discount_rate\n"
        "PR1,P1,Milk days,2026-01-01,2026-01-31,0.1\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    stores, products, promotions = read_reference_csvs(spark, scratch_dir)
    assert [tuple(r) for r in stores.collect()] == [("ST-A-001", "Ayton", "North", "Central")]
    assert sorted(tuple(r) for r in products.collect()) == [("P1", "Milk", "Dairy", 4.5), ("P2", "Tea", "Drinks", None)]
    assert promotions.first()["discount_rate"] == 0.1

"""CSV extract parsing against Python's csv module as a brute-force reader,
on made-up files with the awkward cases, and on the shared extract table."""

import csv
import io
import os
import re

import pandas as pd
import pytest

from orderstar.plans import refresh
from orderstar.schema import EXTRACT_COLUMNS, SOURCE_COLUMNS, SOURCE_HEADERS
from orderstar.sources import extract_csv

INTEGER = re.compile(r"-?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def brute_force(frame: pd.DataFrame):
    """(accepted records as dicts, rejects as (file, line, reason))."""
    accepted, rejected = [], []
    frame = frame.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    for name, group in frame.groupby("file_name"):
        text = "\n".join(b.decode("latin-1") for b in group["raw_line"])
        reader = csv.reader(io.StringIO(text))
        header = next(reader)
        while True:
            line = reader.line_num + 1
            try:
                row = next(reader)
            except StopIteration:
                break
            if row == []:
                continue
            if len(row) != len(header):
                rejected.append((name, line, "field_count"))
                continue
            values, bad = {}, False
            for source, landed, kind in SOURCE_COLUMNS:
                raw = row[header.index(source)] if source in header else None
                if raw in extract_csv.NULL_TOKENS:
                    raw = None
                if raw is not None and kind == "bigint":
                    bad |= not INTEGER.fullmatch(raw)
                    raw = int(raw) if INTEGER.fullmatch(raw) else None
                elif raw is not None and kind == "double":
                    bad |= not DECIMAL.fullmatch(raw)
                    raw = float(raw) if DECIMAL.fullmatch(raw) else None
                values[landed] = raw
            if bad:
                rejected.append((name, line, "bad_number"))
            else:
                accepted.append(values)
    return accepted, rejected


def _file(name, header, rows):
    lines = [",".join(header)] + rows
    physical = "\n".join(lines).split("\n")
    return [(name, i + 1, text.encode("latin-1")) for i, text in enumerate(physical)]


def _made_up_extract(spark):
    # Made-up extract files for the test: swapped columns, an extra column, a
    # missing column, quoted commas, doubled quotes, a quoted line break,
    # null tokens, a leading-zero zip, a bad number and short and long records.
    base = {h: "" for h in SOURCE_HEADERS}
    base.update({"Type": "DEBIT", "Order Item Id": "11", "Order Id": "7", "Customer Zipcode": "02101",
                 "Customer City": "São Paulo", "Customer Street": '"12 ""Main"" St, Apt 4"', "Sales": "10.5",
                 "Order Item Quantity": "2", "Product Name": '"Line one\nline two"', "Latitude": "NaN"})
    plain = list(SOURCE_HEADERS)

    def row(header, **changes):
        values = dict(base, **changes)
        return ",".join(values.get(h, "x") for h in header)

    swapped = list(SOURCE_HEADERS)
    i, j = swapped.index("Sales"), swapped.index("Order Country")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    extra = SOURCE_HEADERS + ["Order Notes"]
    missing = [h for h in SOURCE_HEADERS if h != "Order Status"]
    rows = []
    rows += _file("a.csv", plain, [row(plain), row(plain, **{"Order Item Id": "12", "Order Item Quantity": "two"}), ""])
    rows += _file("b.csv", swapped, [row(swapped, **{"Order Item Id": "21", "Sales": "1e3"})])
    rows += _file("c.csv", extra, [row(extra, **{"Order Item Id": "31"}), row(plain, **{"Order Item Id": "32"})])
    rows += _file("d.csv", missing, [row(missing, **{"Order Item Id": "41", "Order Id": "NULL"}), "1,2,3"])
    return spark.createDataFrame(pd.DataFrame(rows, columns=["file_name", "line_no", "raw_line"]))


def _compare(spark, extract_text):
    accepted, rejected = brute_force(extract_text.toPandas())
    got_rejects = sorted(tuple(r) for r in extract_csv.csv_reject_records(extract_text).collect())
    assert got_rejects == sorted(rejected)
    got = extract_csv.accepted_records(extract_text).toPandas()
    assert list(got.columns) == EXTRACT_COLUMNS
    expected = pd.DataFrame(accepted, columns=EXTRACT_COLUMNS)
    key = lambda df: sorted(
        tuple("<null>" if pd.isna(v) else repr(float(v)) if isinstance(v, (int, float)) else v for v in r)
        for r in df.astype(object).itertuples(index=False)
    )
    assert key(got) == key(expected)


def test_made_up_files(spark):
    _compare(spark, _made_up_extract(spark))


def _one_file(spark, lines):
    rows = [("a.csv", i + 1, text.encode("latin-1")) for i, text in enumerate(lines)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["file_name", "line_no", "raw_line"]))


def _line_with(**fields):
    return ",".join(fields.get(name, "") for _, name, _ in SOURCE_COLUMNS)


def test_quotes_inside_fields_and_numbers_with_line_feeds(spark, monkeypatch):
    # Made-up records with quotes in odd places.
    monkeypatch.setattr(extract_csv, "LINES_PER_BUCKET", 3)
    lines = [
        ",".join(SOURCE_HEADERS), _line_with(product_name='5" screen', order_item_id="1"), _line_with(order_item_id="2"),
        _line_with(product_name='"a ""b"", c"d"e', order_item_id="3"), _line_with(product_name='"two', order_item_id='4'), 'lines, 6" and ""more"" ,"",', '"' + "," * 3,
        _line_with(order_item_id='"12'), '"' + "," * 19, _line_with(order_item_id="5", product_name='x"y"'), _line_with(order_item_id="6"),
    ]
    _compare(spark, _one_file(spark, lines))


def test_a_quote_that_never_closes_takes_the_rest_in_seconds(spark):
    import time

    lines = [",".join(SOURCE_HEADERS), _line_with(order_item_id="1"), _line_with(product_name='"open', order_item_id="2")] + [_line_with(order_item_id="3")] * 10_000
    start = time.monotonic()
    rejects = extract_csv.csv_reject_records(_one_file(spark, lines)).collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(3, "field_count")]
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_extract_table(spark, data_root, folder):
    _compare(spark, spark.read.parquet(os.path.join(data_root, folder, "extract_text.parquet")))


def test_header_drift(spark):
    drift = {r["file_name"]: r for r in extract_csv.header_drift_report(_made_up_extract(spark)).collect()}
    assert drift["a.csv"]["missing"] == [] and not drift["a.csv"]["reordered"] and drift["a.csv"]["columns"] == 53
    assert drift["b.csv"]["reordered"] and drift["b.csv"]["missing"] == []
    assert drift["c.csv"]["unexpected"] == ["Order Notes"] and drift["c.csv"]["columns"] == 54
    assert drift["d.csv"]["missing"] == ["Order Status"] and drift["d.csv"]["columns"] == 52


def test_landing_refuses_to_overwrite(spark, tmp_path):
    import datetime as dt

    from orderstar.sources.landing import SnapshotExists, read_landings

    extract = _made_up_extract(spark)
    root = str(tmp_path / "landing")
    when = dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    report = refresh.extract_to_snapshot(extract, root, when)
    assert report.snapshot == "supply_chain_20200102_030405"
    assert report.rows == 4 and report.columns == 53 and report.bytes > 0 and report.rejected == 3
    kept = spark.read.parquet(f"{root}/rejects").collect()
    assert "1,2,3" in {r.record for r in kept}
    with pytest.raises(SnapshotExists):
        refresh.extract_to_snapshot(extract, root, when)
    log = read_landings(spark, root).collect()
    assert [(r["snapshot"], r["complete"]) for r in log] == [("supply_chain_20200102_030405", True)]


def test_load_audit_adds_up(spark, data_root):
    from orderstar import jobs

    steps = {r["step"]: r for r in jobs.load_audit(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert steps["extract"]["rows"] == steps["land"]["rows"] + steps["reject"]["rows"]
    assert steps["load"]["rows"] == steps["land"]["rows"]
    assert steps["land"]["columns"] == 53 and steps["load"]["columns"] == 55 and steps["land"]["bytes"] > 0

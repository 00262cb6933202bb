"""Delivered-file parsing, CSV reports and model packages."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from furlong.plans import jobs
from furlong.session import scratch_path
from furlong.sources import entry_files as ef
from tests.conftest import assert_rows_equal


def _parse_value(raw, kind):
    if raw is None or raw in ("", "NA"):
        return None
    if kind == "string":
        return raw
    if kind == "date":
        for fmt in ("%Y%m%d", "%Y/%m/%d"):
            try:
                return dt.datetime.strptime(raw, fmt).date()
            except ValueError:
                pass
        return None
    try:
        return int(raw) if kind in ("int", "bigint") else float(raw)
    except ValueError:
        return None


def brute_force_parse(rows):
    """Straightforward Python decoding and splitting of each file."""
    typed, rejects = [], []
    for file_id, content in rows:
        lines = re.split(r"\r?\n", bytes(content).decode("cp932"))
        header = lines[0].split(",")
        for i, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = line.split(",")
            if len(fields) != len(header):
                rejects.append((file_id, i, len(fields), line))
                continue
            rec = [file_id, i]
            for name, _, kind in ef.HEADER_COLUMNS:
                raw = fields[header.index(name)] if name in header else None
                rec.append(_parse_value(raw, kind))
            typed.append(tuple(rec))
    return typed, rejects


def test_entry_files_match_brute_force(spark, sf_dir):
    files = jobs.read_table(spark, sf_dir, "entry_files")
    typed, rejects = ef.parse_entry_files(files)
    exp_typed, exp_rejects = brute_force_parse([(r.file_id, r.content) for r in files.collect()])
    assert_rows_equal(typed.collect(), exp_typed)
    assert_rows_equal(rejects.collect(), exp_rejects)
    assert len(exp_rejects) > 0


def test_header_keeps_fullwidth_tilde(spark):
    # Made-up delivery file for the test: one good line, one NA field, one short line.
    text = (
        "前走レースID(新/馬番無),前走確定着順,前走着差タイム,前走日付,next_top3,休み明け～戦目,性別\r\n"
        "2024010105010101,1,-0.2,20240101,1,1,牡\r\n"
        "2024010105010101,3,NA,2024/01/01,0,,セ\r\n"
        "2024010105010101,取消\r\n"
    )
    files = spark.createDataFrame([(7, bytearray(text.encode("cp932")))], "file_id long, content binary")
    typed, rejects = ef.parse_entry_files(files)
    rows = {r.line_no: r for r in typed.collect()}
    assert rows[2].race_id == 2024010105010101
    assert rows[2].starts_since_layoff == 1.0
    assert rows[3].prev_margin is None and rows[3].starts_since_layoff is None
    assert rows[3].prev_date == dt.date(2024, 1, 1)
    assert rows[2].body_weight is None  # column absent from this file
    assert [(r.line_no, r.field_count) for r in rejects.collect()] == [(4, 2)]


def _first_bytes(folder):
    parts = sorted(glob.glob(os.path.join(folder.replace("file:", ""), "part-*.csv")))
    assert parts
    with open(parts[0], "rb") as fh:
        return fh.read(3)


def test_predictions_csv_round_trip(spark, sf_dir):
    back = jobs.predictions_csv(spark, sf_dir)
    assert back.columns == ["race_id", "prev_rank", "prev_margin", "true_label", "pred_prob", "pred_label"]
    expected = jobs.holdout_predictions(spark, sf_dir).select(*back.columns)
    assert_rows_equal(back.collect(), expected.collect())

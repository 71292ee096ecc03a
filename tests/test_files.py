"""Landing data read straight from files written by the test (made-up records)."""

import json
import os

from orgweave.sources.entities import COMPANIES
from orgweave.sources.files import read_json_lines, read_landing_folder
from orgweave.sources.landing import landing_report, ok_elements, typed_records


def test_landing_folder_statuses(spark, tmp_path):
    base = tmp_path / "landing" / "raw"
    files = {
        "companies/a.json": json.dumps([{"company_id": 1, "company_name": "A|B\tC", "headcount": None}], indent="\t"),
        "companies/b.json": '[{"company_id": 2},]',
        "companies/c.json": "[]",
        "companies/d.json": '[{"company_id": "3"}]',
        "companies/e.json": '[{"company_name": "no key"}]',
        "companies/f.json": '{"company_id": 4}',
    }
    for name, text in files.items():
        path = base / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    found = read_landing_folder(spark, str(tmp_path))
    status = {os.path.basename(r.path): r.status for r in landing_report(found).collect()}
    assert status == {
        "a.json": "ok",
        "b.json": "malformed",
        "c.json": "empty",
        "d.json": "bad_type",
        "e.json": "null_key",
        "f.json": "malformed",
    }
    records = typed_records(ok_elements(found), COMPANIES).collect()
    assert [(r.company_id, r.company_name, r.headcount) for r in records] == [(1, "A|B\tC", None)]


def test_json_lines_keep_bad_lines_aside(spark, tmp_path):
    path = tmp_path / "companies.jsonl"
    path.write_text('{"company_id": 1, "company_name": "A"}\n{"company_id": 2, "headcount": 7}\nnot json\n', encoding="utf-8")
    rows = read_json_lines(spark, str(path), COMPANIES).collect()
    good = sorted((r.company_id, r.company_name, r.headcount) for r in rows if r._corrupt_record is None)
    assert good == [(1, "A", None), (2, None, 7)]
    assert [r._corrupt_record for r in rows if r._corrupt_record is not None] == ["not json"]

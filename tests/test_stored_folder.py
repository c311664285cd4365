"""Folders of delimited and JSON files into datasets, over small files made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from chartframe.plans.stored_folder import inspect_files

FILES = {
    "a/one.csv": "Id,Name,day\r\n1,x,05.02.2024\r\nId,Name,day\r\n2,\"y\r\nz\",06.02.2024\r\n3,short\r\n".encode("utf-16"),
    "a/two.tsv": "day\tid\tname\n07.02.2024\t4\t\n".encode(),
    "a/header only.csv": b"NAME;ID;DAY\n",
    "a/repeats.csv": b"v,V,v_2\n1,2,3\n",
    "b/list.json": b'[{"user": {"id": 7, "tags": ["a"]}, "n": 1}, {"user": null, "n": 2}, {}]',
    "b/lines.jsonl": b'{"n": 3, "user": {"tags": [], "id": null}}\n\n{"user": {}}\n',
    "b/no user.json": '{"n": 4, "user": null}'.encode("utf-16-be"),
    "b/cut.json": b'[{"n": 5}, {"n"',
    "b/none.json": b"[]",
    "c/wide.csv": "id\n1\n".encode("utf-32"),
    "c/blank.csv": b"\n\n",
    "c/notes.txt": b"id,name,day\n1,2,3\n",
}


def test_every_file_is_read_or_skipped_with_a_reason(spark):
    root, out = tempfile.mkdtemp(prefix="folder-"), tempfile.mkdtemp(prefix="datasets-") + "/run"
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(content)
    size = lambda *names: sum(len(FILES[n]) for n in names)
    found = {tuple(r["columns"]): (r["files"], r["rows"], r["bytes"]) for r in inspect_files(spark, root, out).collect()}
    assert found == {
        ("day", "id", "name"): (3, 3, size("a/one.csv", "a/two.tsv", "a/header only.csv")),
        ("v", "v", "v_2"): (1, 1, size("a/repeats.csv")),
        ("n", "user.id", "user.tags"): (2, 5, size("b/list.json", "b/lines.jsonl")),
        ("n", "user"): (1, 1, size("b/no user.json")),
    }
    assert {r["file"]: r["reason"] for r in spark.read.parquet(f"{out}/skipped").collect()} == {
        "b/cut.json": "no JSON", "b/none.json": "empty array", "c/wide.csv": "unknown encoding",
        "c/blank.csv": "empty", "c/notes.txt": "other type"}
    tables = {tuple(t.columns): t for t in (spark.read.parquet(f"{out}/datasets/{d}") for d in os.listdir(f"{out}/datasets"))}
    people = sorted(map(tuple, tables["day", "id", "name"].collect()))
    assert people == [(dt.date(2024, 2, 5), 1, "x"), (dt.date(2024, 2, 6), 2, "y\r\nz"), (dt.date(2024, 2, 7), 4, None)]
    assert [tuple(r) for r in tables["v", "v_3", "v_2"].collect()] == [(1, 2, 3)]
    users = [tuple(r) for r in tables["n", "user.id", "user.tags"].collect()]
    assert sorted(users, key=str) == sorted([(1, 7, '["a"]'), (2, None, None), (None,) * 3, (3, None, "[]"), (None,) * 3], key=str)
    with pytest.raises(FileExistsError):
        inspect_files(spark, root, out)

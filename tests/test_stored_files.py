"""UTF-16 and JSON files against plain readings of the same bytes."""

from __future__ import annotations

import datetime as dt
import json
import re
from chartframe.sources import json_files
from chartframe.sources.encoded_text import decoded, text_records, with_encoding


def fields_of(text: str) -> list[list[str]]:
    """Records of a text, one character after another."""
    records, record, quoted = [], "", False
    for at, c in enumerate(text):
        quoted ^= c == '"'
        if c == "\n" and not quoted:
            records.append(record.removesuffix("\r"))
            record = ""
        else:
            record += c
    records = [r for r in [*records, record] if r]
    if not records:
        return []

    def split(record: str, delimiter: str) -> list[str]:
        fields, quoted = [""], False
        for c in record:
            quoted ^= c == '"'
            if c == delimiter and not quoted:
                fields.append("")
            else:
                fields[-1] += c
        return [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]

    best = max(",;\t|", key=lambda d: len(split(records[0], d)))
    return [split(r, best) for r in records]


# invented files: line ends inside quotes, characters whose bytes look like line ends, odd bytes, marks
TEXT = 'name;"no;te"\r\n\n"a\r\nb";"say ""hi"""\n"";਍ ഊĊ\r\n;\x01b\x01c "x;y" \r\n'


def test_encodings_and_line_ends(spark):
    body = {"utf-8": TEXT.encode(), "utf-16le": TEXT.encode("utf-16le"), "utf-16be": TEXT.encode("utf-16be")}
    files = [("8", body["utf-8"]), ("8m", b"\xef\xbb\xbf" + body["utf-8"]), ("l", body["utf-16le"]), ("lm", b"\xff\xfe" + body["utf-16le"] + b"\n"),
             ("b", body["utf-16be"]), ("bm", b"\xfe\xff" + body["utf-16be"]), ("32", TEXT.encode("utf-32")), ("empty", b""), ("short", b"a\0")]
    df = spark.createDataFrame(files, "file string, content binary")
    assert {r.file: r.encoding for r in with_encoding(df).collect()} == {
        "8": "utf-8", "8m": "utf-8", "l": "utf-16le", "lm": "utf-16le", "b": "utf-16be", "bm": "utf-16be", "32": None, "empty": "utf-8", "short": "utf-8"}
    found = {}
    for r in text_records(decoded(df)).orderBy("file", "record_no").collect():
        found.setdefault(r.file, []).append(r.fields)
    want = [["name", "no;te"], ["a\r\nb", 'say "hi"'], ["", "਍ ഊĊ"], ["", '\x01b\x01c "x;y" ']]
    assert want == fields_of(TEXT)
    assert found == {**dict.fromkeys(["8", "8m", "l", "lm", "b", "bm"], want), "short": [["a\0"]]}


def objects_of(body: str) -> list[dict]:
    try:
        value = json.loads(body)
        found = value if isinstance(value, list) else [value]
    except ValueError:
        try:
            found = [json.loads(line) for line in body.split("\n") if line.strip()]
        except ValueError:
            return []
    return found if all(isinstance(o, dict) for o in found) else []


def day(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
    except ValueError:
        return None


def test_forms_of_json_files(spark):
    # invented files of every form, and broken ones
    bodies = {
        "array": '[{"a": 1}, {"a": "x\\n]["}]', "one": '{\n "a": {"b": [1]}\n}\n', "lines": '{"a": 1}\r\n\n {"a": 1}\n', "cut": '[{"a": 1}, {"a"',
        "cut line": '{"a": 1}\n{"a": ', "nothing": " \n", "null": None, "no objects": "[1, 2]", "mixed": '[{"a": 1}, 2]', "empty": "[]", "two": '{"a": 1} {"a": 2}', "number": "5",
    }
    files = json_files.parsed(spark.createDataFrame(list(bodies.items()), "file string, body string"))
    assert {r.file: r.reason for r in files.select("file", "reason").collect()} == {
        "array": None, "one": None, "lines": None, "cut": "no JSON", "cut line": "no JSON", "nothing": "empty", "null": "empty",
        "no objects": "no objects", "mixed": "no objects", "empty": "empty array", "two": "no JSON", "number": "no objects"}
    rows = json_files.file_objects(files).selectExpr("file", "item_no", "to_json(item) as item").collect()
    assert {(r.file, r.item_no): json.loads(r.item) for r in rows} == {
        ("array", 1): {"a": 1}, ("array", 2): {"a": "x\n]["}, ("one", 1): {"a": {"b": [1]}}, ("lines", 1): {"a": 1}, ("lines", 2): {"a": 1}}

"""Folder inventory and delimited-text jobs over listings and text lines of shared folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartframe.session import new_work_dir, read_table
from chartframe.sources import delimited, delimited_tables, inventory


def listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "file_listing")


def csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "csv_lines")


def readable_files(spark, tables):
    """Readable data files of the shared folders, with kind, size and modification time."""
    return inventory.inventory(listing(spark, tables))


def refused_files(spark, tables):
    """Files refused with a reason: links, empty data files, oversized workbooks."""
    return inventory.skipped(listing(spark, tables))


def unreadable_types(spark, tables):
    """Files of unreadable types per extension, with three example paths."""
    return inventory.ignored_by_type(listing(spark, tables))


def folder_fingerprint(spark, tables):
    """Order-free fingerprint of the readable files."""
    return inventory.fingerprint(inventory.inventory(listing(spark, tables)))


def readable_totals(spark, tables):
    """How many data files an inspect run reads, in how many folders, and how many bytes."""
    return inventory.totals(inventory.inventory(listing(spark, tables)))


def datasets_by_columns(spark, tables):
    """Data files grouped into datasets by their set of column names."""
    return inventory.group_datasets(listing(spark, tables))


def text_file_encodings(spark, tables):
    """UTF-16 or UTF-8 for every delimited text file, from its first bytes."""
    return inventory.detect_encoding(listing(spark, tables))


def csv_delimiters(spark, tables):
    """Delimiter and header width of every delimited file."""
    return delimited.sniff(delimited.records(csv_lines(spark, tables))).select("file", "delimiter", "header_fields")


def csv_preambles(spark, tables):
    """Header line of each delimited file below any comment preamble."""
    return delimited.preamble(csv_lines(spark, tables))


def csv_lenient_counts(spark, tables):
    """Well-formed and malformed records of each delimited file with a header, from the written ingest log."""
    log = delimited_tables.write_ingest_log(csv_lines(spark, tables), new_work_dir(spark, "csv-counts"))
    return log.where("records is not null").select("file", "records", "malformed")


def csv_ingest_log(spark, tables):
    """Read or skipped, with reason and malformed count, for every delimited file."""
    log = delimited_tables.write_ingest_log(csv_lines(spark, tables), new_work_dir(spark, "csv-log"))
    return log.select("file", "status", "reason", "malformed")


def csv_repeated_headers(spark, tables):
    """Header lines repeated inside the data of delimited files."""
    return delimited.repeated_headers(csv_lines(spark, tables))


def csv_decimal_commas(spark, tables):
    """Whether each delimited file writes numbers with a decimal comma."""
    return delimited.decimal_comma(csv_lines(spark, tables))


def csv_summary_rows(spark, tables):
    """Delimited files that end in a summary row such as 'Total'."""
    return delimited.summary_rows(csv_lines(spark, tables))


def csv_column_types(spark, tables):
    """Inferred type of every column of every delimited file."""
    return delimited.infer_types(csv_lines(spark, tables))


def csv_folder_datasets(spark, tables):
    """Every delimited file read, repaired, grouped into datasets and written as tables."""
    return delimited_tables.ingest_folder(csv_lines(spark, tables), new_work_dir(spark, "csv-datasets"))


_PATH_FACTS = """
WITH f AS (
  SELECT path, modified, length, is_link, string_split(path, '/') AS parts FROM file_listing),
g AS (
  SELECT *, parts[length(parts)] AS name, parts[1:length(parts) - 1] AS folders FROM f),
h AS (
  SELECT *, CASE WHEN contains(name, '.') THEN lower('.' || split_part(name, '.', -1)) END AS ext,
         len(list_filter(parts, lambda p: starts_with(p, '.'))) > 0 AS hidden,
         len(list_filter(folders, lambda x: lower(x) IN ('node_modules', '__pycache__', '$recycle.bin')
                                       OR ends_with(lower(x), '-viz'))) > 0 AS bad_folder,
         length(folders) > 8 AS too_deep FROM g),
k AS (
  SELECT *, CASE WHEN ext IN ('.csv', '.tsv', '.tab') THEN 'csv' WHEN ext IN ('.json', '.jsonl', '.ndjson') THEN 'json'
                 WHEN ext = '.parquet' THEN 'parquet' WHEN ext = '.xlsx' THEN 'xlsx' END AS kind
  FROM h WHERE NOT hidden AND NOT bad_folder AND NOT too_deep)
"""

READABLE_FILES_SQL = _PATH_FACTS + """
SELECT path AS rel, ext AS extension, kind, length AS size, modified FROM k
WHERE NOT is_link AND kind IS NOT NULL AND length > 0 AND NOT (ext = '.xlsx' AND length > 83886080)
"""

REFUSED_FILES_SQL = _PATH_FACTS + """
SELECT rel, reason FROM (
  SELECT path AS rel, CASE WHEN is_link THEN 'link'
                           WHEN kind IS NOT NULL AND length = 0 THEN 'empty'
                           WHEN ext = '.xlsx' AND length > 83886080 THEN 'too_large' END AS reason FROM k)
WHERE reason IS NOT NULL
"""

CSV_PREAMBLES_SQL = r"""
WITH l AS (
  SELECT file, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS line FROM csv_lines),
c AS (SELECT *, NOT regexp_matches(line, '^\s*$') AND NOT starts_with(line, '#') AS cand FROM l),
h AS (SELECT file, min(line_no) FILTER (WHERE cand) AS hl FROM c GROUP BY 1)
SELECT h.file, h.hl AS header_line_no,
       count(*) FILTER (WHERE h.hl IS NULL OR c.line_no < h.hl) AS preamble_lines,
       max(CASE WHEN c.line_no = h.hl THEN c.line END) AS header
FROM h JOIN c USING (file) GROUP BY h.file, h.hl
"""

UNREADABLE_TYPES_SQL = _PATH_FACTS + """
SELECT coalesce(ext, '(no extension)') AS extension, count(*) AS files,
       list_slice(list_sort(list(path)), 1, 3) AS examples
FROM k WHERE NOT is_link AND kind IS NULL GROUP BY 1
"""

CSV_SUMMARY_ROWS_SQL = r"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS line FROM csv_lines),
n AS (SELECT * FROM l WHERE NOT regexp_matches(line, '^\s*$')),
last AS (SELECT file, count(*) AS c, arg_max(line_no, line_no) AS line_no, arg_max(line, line_no) AS line
         FROM n GROUP BY 1),
w AS (SELECT file, line_no, c,
             regexp_replace(regexp_extract(line, '^([^,;\t|]*)', 1), '^["''\s]+|["''\s]+$', '', 'g') AS word
      FROM last)
SELECT file, line_no, word FROM w
WHERE c >= 2 AND regexp_matches(word, '(?i)^((grand[ _-]?)?(sub[ _-]?)?totals?|sum)$')
"""

DATASETS_BY_COLUMNS_SQL = """
WITH f AS (
  SELECT length, list_sort(list_distinct(list_transform(columns, lambda c: lower(c)))) AS names
  FROM file_listing WHERE columns IS NOT NULL),
d AS (SELECT names, count(*) AS files, sum(length) AS bytes FROM f GROUP BY names)
SELECT 'ds' || CAST(row_number() OVER (ORDER BY bytes DESC, array_to_string(names, ',')) AS VARCHAR) AS dataset_id,
       names AS columns, files, CAST(bytes AS BIGINT) AS bytes
FROM d
"""

TEXT_FILE_ENCODINGS_SQL = r"""
WITH f AS (SELECT path, hex(head) AS h FROM file_listing WHERE regexp_matches(lower(path), '\.(csv|tsv|tab)$')),
g AS (SELECT path, h, CAST(floor(least(length(h) / 2, 4096) / 2) AS BIGINT) AS p FROM f),
z AS (SELECT path, h, p,
             len(list_filter(range(p), lambda i: substring(h, i * 4 + 1, 2) = '00')) AS even,
             len(list_filter(range(p), lambda i: substring(h, i * 4 + 3, 2) = '00')) AS odd FROM g)
SELECT path AS rel,
       CASE WHEN starts_with(h, 'FFFE0000') OR starts_with(h, '0000FEFF') THEN 'utf-8'
            WHEN starts_with(h, 'FFFE') THEN 'utf-16le'
            WHEN starts_with(h, 'FEFF') THEN 'utf-16be'
            WHEN p >= 4 AND odd >= p * 0.3 AND even <= p * 0.05 THEN 'utf-16le'
            WHEN p >= 4 AND even >= p * 0.3 AND odd <= p * 0.05 THEN 'utf-16be'
            ELSE 'utf-8' END AS encoding,
       starts_with(h, 'EFBBBF') OR starts_with(h, 'FFFE') OR starts_with(h, 'FEFF') AS has_bom
FROM z
"""

"""Reading pipe-delimited feed files, each bound by its own header.

Spark's CSV reader binds a multi-file read by position, drops empty lines and
does not expose line numbers, while the feed needs every file bound by its
own header names, physical line numbers (the last write of a retailer line
wins by line order) and whole-file failure on invalid UTF-8.  So:

1. the file listing is a DataFrame (paths only; contents are not loaded),
2. large files are cut into ranges: a first pass notes per range how many lines
   it has and whether a quoted field runs over its end, from which running
   totals give every range its first line number and state,
3. files and ranges are spread over tasks and each task streams them with
   Python's csv module, emitting bounded Arrow batches of (source_file,
   line_no, fields, error) rows, and
4. binding header names to columns, and the union of all files, are Spark
   expressions and joins over those rows.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pricefold.session import ship_package

LINE_SCHEMA = "source_file string, line_no bigint, fields array<string>, error string"
_ARROW_SCHEMA = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()),
                           ("fields", pa.list_(pa.string())), ("error", pa.string())])
BATCH_ROWS = 8192
CHUNK_BYTES = 1 << 20
_LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)")
_LINE_END = re.compile(rb"\r\n?|\n")
# Bytes of a file that one task reads; a record belongs to the range where it begins.
RANGE_BYTES = 64 << 20
RANGE_SCHEMA = "path string, name string, part bigint, begin bigint, lines bigint, if_outside boolean, if_inside boolean"


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(path, length) of every file under `folder` matching `glob`.  Only the
    listing is read: file contents are not selected, so not loaded."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder).select("path", "length"))


def _open_binary(path: str):
    if path.startswith("file:"):
        from urllib.parse import unquote, urlparse
        return open(unquote(urlparse(path).path), "rb")
    from pyarrow import fs
    filesystem, inner = fs.FileSystem.from_uri(arrow_uri(path))
    return filesystem.open_input_file(inner)


def arrow_uri(path: str) -> str:
    """Hadoop names S3 paths s3a:// or s3n://; Arrow knows them as s3://."""
    return re.sub("^s3[an]://", "s3://", path)


def _text_lines(stream, state: dict) -> Iterator[list[str]]:
    """Decode UTF-8 incrementally (strictly) and yield the lines of each chunk
    with their ends: LF, CR or CRLF."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="strict")
    pending = ""
    while True:
        chunk = stream.read(CHUNK_BYTES)
        final = not chunk
        try:
            text = pending + decoder.decode(chunk or b"", final=final)
        except UnicodeDecodeError as exc:
            # line of the offending byte: lines already yielded, plus the
            # lines that end before it in the text not yet yielded, plus one
            unread = pending + exc.object[:exc.start].decode("utf-8")
            state["error_line"] = state["line"] + len(_LINE.findall(unread)) + 1
            raise
        lines = list(io.StringIO(text, newline=""))
        # After a CR, the next chunk may begin with this line's LF.
        pending = lines.pop() if text and not text.endswith("\n") and not final else ""
        state["line"] += len(lines)
        yield lines
        if final:
            return


def ends_inside(data: bytes, inside: bool, sep: str = "|") -> bool:
    """Whether a quoted field is open at the end of `data`, which begins at the
    start of a line, inside a quoted field or not.

    A quote opens a field only where the field begins; inside, two quotes stand
    for one, and a single one closes.
    """
    at = 0
    if inside:
        closed = re.compile(rb'[^"]*+(?:""[^"]*+)*+("?)').match(data)
        if not closed[1]:
            return True
        at = closed.end()
    quoted = re.compile(rb'(?<![^\r\n%s])"[^"]*+(?:""[^"]*+)*+("?)' % re.escape(sep.encode()))
    return any(not field[1] for field in quoted.finditer(data, at))


def scan_range(stream, start: int, stop: int, sep: str = "|") -> tuple[int, int, bool, bool]:
    """Where the first line that begins in a range of a file begins, the number
    of lines from there to the first line of the next range, and whether a
    quoted field is open there if none was (and if one was) at the beginning."""
    before = max(start - 1, 0)
    stream.seek(before)
    data = bytearray(stream.read(stop - before))
    whole = len(data) < stop - before

    def next_line(at: int) -> int:
        nonlocal whole
        while True:
            found = _LINE_END.search(data, at)
            if found and (found.end() < len(data) or whole):
                return found.end()
            if whole:
                return len(data)
            more = stream.read(CHUNK_BYTES)
            whole = not more
            data.extend(more)

    begin = next_line(0) if start else 0
    end = max(begin, next_line(stop - 1 - before)) if stop - 1 - before < len(data) else len(data)
    lines = bytes(data[begin:end])
    count = lines.count(b"\n") + lines.count(b"\r") - lines.count(b"\r\n") + (lines[-1:] not in (b"", b"\n", b"\r"))
    return before + begin, count, ends_inside(lines, False, sep), ends_inside(lines, True, sep)


def delimited_records(name: str, stream, sep: str = "|", first_line: int = 0, lines: int | None = None,
                      inside: bool = False) -> Iterator[tuple]:
    """(source_file, line_no, fields, error) for every record of one file, or of
    the part that begins where `stream` stands.

    line_no is the physical line where the record starts (a quoted field may
    span lines); an empty line is a record with no fields.  Invalid UTF-8
    ends the file with one row whose error is 'invalid_utf8'.  A part has
    `first_line` lines before it and gives the records that begin on its own
    `lines`; if it begins `inside` a quoted field, that record is not its own.
    """
    state = {"line": first_line}
    physical = chain.from_iterable(_text_lines(stream, state))
    reader = csv.reader(physical, delimiter=sep, quotechar='"', doublequote=True, strict=False)
    before = first_line
    try:
        while inside:
            before += 1
            inside = ends_inside(next(physical, "").encode(), True, sep) and (lines is None or before < first_line + lines)
        start = before + 1
        while lines is None or start <= first_line + lines:
            fields = next(reader, None)
            if fields is None:
                return
            yield (name, start, fields, None)
            start = before + reader.line_num + 1
    except UnicodeDecodeError:
        yield (name, state["error_line"], None, "invalid_utf8")
    except csv.Error as exc:
        yield (name, before + reader.line_num, None, f"malformed: {exc}")


def _range_scanner(sep: str, range_bytes: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, name, part in zip(*(batch.column(c).to_pylist() for c in ("path", "name", "part"))):
                with _open_binary(path) as stream:
                    found = scan_range(stream, part * range_bytes, (part + 1) * range_bytes, sep)
                yield pa.RecordBatch.from_pylist([dict(zip(
                    ("path", "name", "part", "begin", "lines", "if_outside", "if_inside"), (path, name, part, *found)))])

    return scan


def _file_reader(sep: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)  # a setting of each worker process
        rows: list[tuple] = []

        def flush():
            cols = list(zip(*rows)) if rows else [[], [], [], []]
            out = pa.RecordBatch.from_arrays([pa.array(list(c), type=t.type) for c, t in zip(cols, _ARROW_SCHEMA)],
                                             schema=_ARROW_SCHEMA)
            rows.clear()
            return out

        for batch in batches:
            for part in batch.to_pylist():
                try:
                    with _open_binary(part["path"]) as stream:
                        stream.seek(part["begin"])
                        for record in delimited_records(part["name"], stream, sep, part["first_line"], part["lines"], part["inside"]):
                            rows.append(record)
                            if len(rows) >= BATCH_ROWS:
                                yield flush()
                except OSError as exc:
                    rows.append((part["name"], 0, None, f"unreadable: {exc}"))
        if rows:
            yield flush()

    return read


def place_ranges(scanned: DataFrame) -> DataFrame:
    """Give every scanned range the number of lines before it in its file and
    whether it begins inside a quoted field.

    What a range does to that state is to set it, keep it or turn it around.  So
    the state follows from the last range that set it and from how often it was
    turned since: two running totals per file over one small row per range.
    """
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = F.col("if_outside") & ~F.col("if_inside")
    sets = F.col("if_outside") == F.col("if_inside")
    odd = F.count_if(turns).over(upto) % 2 == 1
    marked = scanned.withColumn("odd", odd).withColumn("set", F.when(sets, F.col("if_outside") != F.col("odd")))
    return marked.select(
        "path", "name", "begin", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("first_line"), "lines",
        (F.coalesce(F.last("set", ignorenulls=True).over(before), F.lit(False))
         != F.coalesce(F.last("odd").over(before), F.lit(False))).alias("inside"))


def spread_by_size(files: DataFrame, size_column: str, n: int) -> DataFrame:
    """Deal files out to `n` tasks round-robin in descending size, so large
    files land in different tasks.  The listing has one row per file, so the
    ordering window over it is small."""
    order = Window.orderBy(F.col(size_column).desc_nulls_last(), F.col("path"))
    slot = (F.row_number().over(order) - 1) % F.lit(n)
    return files.withColumn("_slot", slot).repartition(n, "_slot").drop("_slot")


def read_delimited(files: DataFrame, sep: str = "|", name_column: str = "path",
                   num_partitions: int | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of every file in `files` (a DataFrame with `path`, the column
    giving the source name and optionally `length` in bytes).

    A file of up to `range_bytes` is read whole by one task, streaming; a larger
    one is cut into ranges of that size, read by as many tasks.  Files of
    unknown length are read whole.
    """
    spark = files.sparkSession
    ship_package(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = F.coalesce("length", F.lit(0)) if "length" in files.columns else F.lit(0)
    sized = files.select("path", F.col(name_column).alias("name"), length.cast("bigint").alias("length"))
    nothing = F.lit(0).cast("bigint")
    whole = sized.where(F.col("length") <= range_bytes).select(
        "path", "name", nothing.alias("begin"), nothing.alias("first_line"), F.lit(None).cast("bigint").alias("lines"),
        F.lit(False).alias("inside"), "length")
    last = F.ceil(F.col("length") / range_bytes).cast("bigint") - 1
    cut = sized.where(F.col("length") > range_bytes).select("path", "name", F.explode(F.sequence(nothing, last)).alias("part"))
    ranges = place_ranges(cut.repartition(n, "path", "part").mapInArrow(_range_scanner(sep, range_bytes), RANGE_SCHEMA))
    parts = whole.unionByName(ranges.where("lines > 0").withColumn("length", F.lit(range_bytes).cast("bigint")))
    return spread_by_size(parts, "length", n).drop("length").mapInArrow(_file_reader(sep), LINE_SCHEMA)


def _normal(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "[ \ufeff]", ""))


def header_positions(records: DataFrame, columns: Sequence[str], retailer_column: str = "id_comercio",
                     retailer_marker: str = "id_comercio") -> DataFrame:
    """Per file: the 1-based position in its header (its first record, line
    1) of each canonical column, 0 when absent.

    Every column binds to the first header name equal to it; the retailer
    column binds to the first name that, lower-cased without spaces or BOM,
    contains `retailer_marker`.
    """
    header = records.where((F.col("line_no") == F.lit(1)) & F.col("error").isNull()).select(
        "source_file",
        F.transform("fields", lambda n: F.regexp_replace(F.regexp_replace(n, "^\ufeff", ""),
                                                          "[\r\n]+$", "")).alias("names"))
    pos = {}
    for c in columns:
        if c == retailer_column:
            pos[c] = F.array_position(F.transform("names", lambda n: _normal(n).contains(retailer_marker)), True)
        else:
            pos[c] = F.array_position(F.col("names"), c)
    return header.select("source_file", *[p.cast("int").alias(f"_pos_{c}") for c, p in pos.items()])


def bind_by_header(records: DataFrame, columns: Sequence[str], retailer_column: str = "id_comercio",
                   retailer_marker: str = "id_comercio", headers: DataFrame | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Data records as rows of the canonical `columns`, each file bound by its
    own header names, never by position.  A column the header lacks, or a
    short record, reads as null; extra names are ignored.

    The position table has one row per file, so it is broadcast: records are
    never shuffled by file (one file can hold a large share of all lines).
    Records are read twice (header rows and data rows), so pass records
    staged as a table (see stage_table) rather than a fresh file scan, or pass
    the header rows as `headers` when they are stored apart.  Columns of the
    records named in `keep` stay.
    """
    positions = F.broadcast(header_positions(records if headers is None else headers, columns, retailer_column, retailer_marker))
    rows = records.where(F.col("error").isNull() & (F.col("line_no") > F.lit(1))).join(positions, "source_file")
    values = [F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("fields", F.col(f"_pos_{c}"))).alias(c)
              for c in columns]
    return rows.select("source_file", "line_no", *values, *keep)


def file_errors(records: DataFrame) -> DataFrame:
    """Files whose reading failed (invalid UTF-8, malformed or unreadable),
    with the line where it failed."""
    return (records.where(F.col("error").isNotNull())
            .groupBy("source_file").agg(F.min("line_no").alias("error_line"), F.first("error").alias("error")))

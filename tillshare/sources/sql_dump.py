"""SQL text dumps: writing tables as statements, and restoring them without a database."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillshare.session import checkpointed

# Types of databases under names that Spark does not know.
_TYPES = {"TEXT": "STRING", "INTEGER": "BIGINT", "REAL": "DOUBLE", "DATETIME": "TIMESTAMP"}
_STATEMENT = r"(?i)^\s*(INSERT|CREATE|PRAGMA|BEGIN|COMMIT|DELETE|DROP)\b"
_INSERT = r'(?i)\s*INSERT INTO "?([^"\s(]+)"?\s+VALUES\s*\('
_CREATE = r'(?is)\s*CREATE TABLE (?:IF NOT EXISTS )?"?([^"\s(]+)"?\s*\((.*)\)\s*;\s*$'
_IGNORED = r"(?i)\s*(PRAGMA|BEGIN|COMMIT)\b"
_VALUE = r"(?:'(?:[^']|'')*'|NULL|[-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?)"
# Rows in a file of a dump: compressed files cannot be split, so each is one task's work when it is read.
_FILE_ROWS = 1_000_000


def value_text(column: Column, kind: T.DataType) -> Column:
    """A value as a dump shows it, without quotes: timestamps in UTC with six decimals, others as Spark casts them."""
    if not isinstance(kind, T.TimestampType):
        return column.cast("string")
    clock = F.pmod(F.unix_micros(column), F.lit(86_400_000_000))
    date = F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int")).cast("string")
    second = F.floor(clock / 1_000_000)
    minute = F.floor(second / 60)
    # One number with the digits 1HHMMSSffffff.
    digits = (F.lit(10**12) + F.floor(minute / 60) * 10**10 + minute % 60 * 10**8 + second % 60 * 10**6 + clock % 1_000_000).cast("string")
    return F.concat(date, F.lit(" "), digits.substr(2, 2), F.lit(":"), digits.substr(4, 2), F.lit(":"), digits.substr(6, 2), F.lit("."), digits.substr(8, 6))


def write_sql_dump(tables: Mapping[str, DataFrame], path: str, compression: str = "none") -> None:
    """Write the tables as text files of SQL statements below ``path``, one INSERT for each row.

    Numbers are bare, NULL is NULL, and everything else stands in single quotes, inner ones doubled.
    The files in the order of their names are one script: a table's CREATE TABLE comes before its rows.
    ``compression`` is that of Spark's text files, such as gzip; a dump is many times as large as its tables in Parquet.
    """
    for number, (name, table) in enumerate(tables.items()):
        columns = ", ".join(f'"{f.name}" {f.dataType.simpleString().upper()}' for f in table.schema.fields)
        create = table.sparkSession.range(1, numPartitions=1).select(F.lit(f'CREATE TABLE "{name}" ({columns});'))
        values = []
        for f in table.schema.fields:
            text = value_text(F.col(f"`{f.name}`"), f.dataType)
            if not isinstance(f.dataType, T.NumericType):
                free = not isinstance(f.dataType, (T.DateType, T.TimestampType))
                text = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")) if free else text, F.lit("'"))
            values.append(F.coalesce(text, F.lit("NULL")))
        rows = table.select(F.concat(F.lit(f'INSERT INTO "{name}" VALUES('), F.concat_ws(",", *values), F.lit(");")))
        create.write.text(f"{path}/{number:03}-{name}-0", compression, lineSep="\n")
        rows.write.option("maxRecordsPerFile", _FILE_ROWS).text(f"{path}/{number:03}-{name}-1", compression, lineSep="\n")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files, with the file and block that each lies in, and one number (``mark``) for both."""
    file, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return spark.read.text(path, lineSep="\n").select("value", F.xxhash64(file, block).alias("mark"), file.alias("file"), block.alias("block"))


def _blocks(batches: Iterable[pa.RecordBatch], odd: set[int] | None) -> Iterator[tuple[str, pa.RecordBatch, pa.Array]]:
    """What the blocks of lines hold, each with lines of its block: ``statements`` that lie in it whole, and at its end
    ``head``, the lines before its first statement, and ``tail``, its last statement, which the next block may continue.

    ``odd`` has the marks of the blocks that begin inside quoted text.  While it is None, only the first block of each file is
    read, which begins outside, and every block ends with the number of its ``quotes``.  A line begins inside quoted text if
    an odd number of quotes comes before it; doubled quotes do not change that.  A statement goes from a line outside
    quotes that begins one to the next such line.
    """
    here, quotes, head, held = None, 0, None, []

    def ended() -> Iterator[tuple[str, pa.RecordBatch, pa.Array]]:
        for kind, lines in (("head", held if head is None else head), ("tail", [] if head is None else held)):
            if lines:
                yield kind, here, pa.array(["\n".join(lines)])
        if odd is None:
            yield "quotes", here, pa.array([str(quotes)])

    for batch in batches:
        marks = batch["mark"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(start, end - start)
            if not len(part):
                continue
            if here is None or here["mark"][0] != part["mark"][0]:
                if here is not None:
                    yield from ended()
                quotes, head, held = int(odd is not None and marks[start] in odd), None, []
            here, lines = part, part["value"]
            found = pc.count_substring(lines, "'").to_numpy().astype("int64")
            outside = (np.cumsum(found) - found + quotes) % 2 == 0
            quotes += int(found.sum())
            if odd is None and part["block"][0].as_py():
                continue
            begins = outside & pc.match_substring_regex(lines, _STATEMENT).to_numpy(zero_copy_only=False)
            whole = begins & (found % 2 == 0) & pc.ends_with(lines, ";").to_numpy(zero_copy_only=False)
            joined, last = [], -1
            # The end of the lines stands for a whole one if the last line is.
            for i in [*np.flatnonzero(~whole).tolist(), *([len(whole)] if whole[-1] else [])]:
                if i > last + 1 or (i < len(whole) and begins[i]):
                    if head is None:
                        head = held
                    elif held:
                        joined.append("\n".join(held))
                    held = []
                last = i
                if i < len(whole) and not (outside[i] and not lines[i].as_py().strip()):
                    held.append(lines[i].as_py())
            yield "statements", here, lines if whole.all() else lines.filter(pa.array(whole))
            if joined:
                yield "statements", here, pa.array(joined)
    if here is not None:
        yield from ended()


def _inserts(statements: pa.Array) -> Iterator[tuple[str | None, str, pa.Array]]:
    """The INSERT statements by their table and the text before their values; other statements one by one, without a table."""
    while len(statements):
        first = statements[0].as_py()
        if found := re.match(_INSERT, first):
            same = pc.starts_with(statements, found[0])
            yield found[1], found[0], statements if pc.all(same).as_py() else statements.filter(same)
        else:
            same = pc.equal(statements, first)
            yield None, first, statements.filter(same)
        statements = statements.filter(pc.invert(same))


def _noted(table: str | None, text: str) -> tuple[str, str, str | None] | None:
    """What restoring needs to know of a statement: the table it fills or creates, or that it cannot be read."""
    if table is not None:
        return "filled", table, None
    if found := re.match(_CREATE, text):
        return "created", found[1], found[2]
    return None if re.match(_IGNORED, text) else ("unread", "", text[:200])


_NOTE = pa.schema([("kind", pa.string()), ("name", pa.string()), ("text", pa.string())])
_NOTED = "kind string, name string, text string"


def _notes(statements: pa.Array, known: set[tuple[str, str]]) -> list[tuple[str, str, str | None]]:
    """The notes on the statements whose kind and name are not ``known`` yet."""
    new = {}
    for table, text, _ in _inserts(statements):
        note = _noted(table, text)
        if note and note[:2] not in known:
            known.add(note[:2])
            new[note[:2]] = note
    return list(new.values())


def _surveyed(lines: DataFrame) -> tuple[DataFrame, set[int], DataFrame]:
    """Notes on the statements in each file, the marks of blocks that begin inside quoted text, and the statements that lie across the ends of blocks."""

    def survey(lines: DataFrame, odd: set[int] | None) -> DataFrame:
        def notes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place, known = None, set()
            for kind, here, found in _blocks(batches, odd):
                if place != (place := (here["file"][0].as_py(), here["block"][0].as_py())):
                    known = set()
                new = _notes(found, known) if kind == "statements" else [(kind, "", found[0].as_py())]
                if new:
                    columns = [pa.array(column, field.type) for column, field in zip(zip(*new), _NOTE)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([place[0]] * len(new)), pa.array([place[1]] * len(new))], [*_NOTE.names, "file", "block"])

        return checkpointed(lines.mapInArrow(notes, f"{_NOTED}, file string, block long"))

    noted, odd = survey(lines, None), set()
    # Only the blocks after a file's first may begin inside quoted text; most files are one block.
    later = [row.file for row in noted.where("kind = 'quotes' AND block > 0").select("file").distinct().collect()]
    if later:
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        quotes = noted.where("kind = 'quotes'").select(F.xxhash64("file", "block").alias("mark"), F.sum(F.col("text").cast("long")).over(earlier).alias("before"))
        odd = {row.mark for row in quotes.where("before % 2 = 1").collect()}
        noted = noted.union(survey(lines.where(F.col("file").isin(later) & (F.col("block") > 0)), odd))
    noted = noted.where("kind <> 'quotes'")
    pieces = noted.where("kind IN ('head', 'tail')").select("file", F.struct("block", "kind", "text").alias("piece"))
    so_far = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    numbered = pieces.withColumn("number", F.sum((F.col("piece.kind") == "tail").cast("int")).over(so_far))
    across = numbered.groupBy("file", "number").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return noted.where("kind NOT IN ('head', 'tail')"), odd, across.select(F.array_join("pieces.text", "\n").alias("statement"))


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """The statements (``statement``) of SQL text files, which may be large and are split into blocks.

    Lines are put together where they are read; only statements across the ends of blocks are shuffled.
    """
    lines = _lines(spark, path)
    _, odd, across = _surveyed(lines)

    def statements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, _, found in _blocks(batches, odd):
            if kind == "statements":
                yield pa.RecordBatch.from_arrays([found], ["statement"])

    return lines.select("value", "mark").mapInArrow(statements, "statement string").union(across)


def _values(name: str, before: str, statements: pa.Array, width: int) -> pa.RecordBatch:
    """The values of INSERT statements that all begin with ``before``, as text without quotes.

    Anything but ``width`` values, each quoted text, a number or NULL, is an error.
    """
    plain = pc.match_substring_regex(statements, rf"(?s)^{re.escape(before)}{_VALUE}(?:,{_VALUE}){{{width - 1}}}\);$")
    names = [f"v{i}" for i in range(width)]
    others = []
    if not pc.all(plain).as_py():
        for statement in statements.filter(pc.invert(plain)).to_pylist():
            inside = re.fullmatch(r"(?s)(.*)\)\s*;\s*", statement[len(before) :])
            found = re.findall(rf"(?i)\s*({_VALUE})\s*(?:,|$)|(.)", inside[1]) if inside else []
            if len(found) != width or any(wrong for _, wrong in found) or inside[1].rstrip().endswith(","):
                raise ValueError(f"cannot read {width} values of {name} in {statement[:200]}")
            others.append([None if v.upper() == "NULL" else v[1:-1].replace("''", "'") if v[0] == "'" else v for v, _ in found])
        statements = statements.filter(plain)
    read = [pa.Table.from_arrays([pa.array(column, pa.string()) for column in zip(*others)], names)] if others else []
    if len(statements):
        rows = pc.binary_slice(statements.cast(pa.binary()), len(before.encode()), -2)
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), b"\n")[0].as_buffer()
        read.append(csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(use_threads=False, block_size=len(text) + 1, column_names=names),
            csv.ParseOptions(quote_char="'", newlines_in_values=True, ignore_empty_lines=False),
            csv.ConvertOptions(check_utf8=False, column_types=dict.fromkeys(names, pa.string()), null_values=["NULL"], strings_can_be_null=True, quoted_strings_can_be_null=False),
        ))
    return pa.concat_tables(read).combine_chunks().to_batches()[0]


def _columns(definition: str) -> T.StructType:
    """The columns of a CREATE TABLE, given what stands between its brackets."""
    found = re.findall(r'(?:^|,)\s*(?:"([^"]+)"|(\w+))\s+(\w+(?:\s*\([\d\s,]+\))?)', definition)
    names = {quoted or bare: kind.upper() for quoted, bare, kind in found}
    return T.StructType.fromDDL(", ".join(f"`{name}` {_TYPES.get(kind, kind)}" for name, kind in names.items()))


def restore_sql_dump(spark: SparkSession, dump: str, target: str) -> dict[str, DataFrame]:
    """Restore every table of the dump as Parquet in ``target/<name>``, with the names and types of its CREATE TABLE.

    ``dump`` names text files, also by a pattern and compressed.  A statement lies in one file.  Transaction and PRAGMA
    statements are passed over; any other statement that is not a CREATE TABLE or an INSERT of all
    columns, a value that does not fit its column, and rows of a table that is never created are errors.
    Tables without rows are restored empty.

    Rows go from the text to the table without a copy between.  Each table reads the files that have rows of it.
    """
    lines = _lines(spark, dump)
    notes, odd, across = _surveyed(lines)
    across = checkpointed(across)

    def noted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            yield pa.RecordBatch.from_pylist([dict(zip(_NOTE.names, note)) for note in _notes(batch["statement"], known)], _NOTE)

    found = notes.drop("block").union(across.mapInArrow(noted, _NOTED).withColumn("file", F.lit(None).cast("string"))).distinct().collect()
    for row in found:
        if row.kind == "unread":
            raise ValueError(f"cannot read the statement {row.text}")
    created = {row.name: _columns(row.text) for row in found if row.kind == "created"}
    for row in found:
        if row.name not in created:
            raise ValueError(f"the dump has rows of {row.name} but does not create it")
    restored = {}
    for name, schema in created.items():
        width = len(schema)

        def values(statements: pa.Array, name: str = name, width: int = width) -> Iterator[pa.RecordBatch]:
            for table, before, same in _inserts(statements):
                if table == name:
                    yield _values(name, before, same, width)

        def in_blocks(batches: Iterable[pa.RecordBatch], values: Callable = values) -> Iterator[pa.RecordBatch]:
            for kind, _, found in _blocks(batches, odd):
                if kind == "statements":
                    yield from values(found)

        def in_statements(batches: Iterable[pa.RecordBatch], values: Callable = values) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from values(batch["statement"])

        texts = ", ".join(f"v{i} string" for i in range(width))
        files = [row.file for row in found if row.kind == "filled" and row.name == name and row.file]
        rows = lines.where(F.col("file").isin(files)).select("value", "mark").mapInArrow(in_blocks, texts).union(across.mapInArrow(in_statements, texts))
        typed = rows.select(*[_typed(F.col(f"v{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
        typed.write.parquet(f"{target}/{name}", compression="zstd")
        restored[name] = spark.read.parquet(f"{target}/{name}")
    return restored


def _typed(text: Column, kind: T.DataType) -> Column:
    return F.concat(text, F.lit("+00:00")).cast(kind) if isinstance(kind, T.TimestampType) else text.cast(kind)

"""Delivered zip archives: fingerprint, unpack and tag with provenance.

Archives arrive as rows ``(archive_name, received_at, content)``.  A zip does not split,
so each archive is one unit of work.  Tasks decompress its data member as a stream and
emit lines in chunks of bounded size, so a task needs room for the zips of one Arrow batch
(``spark.sql.execution.arrow.maxBytesPerBatch``) but never for what they unpack to.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.text import MISSING_TOKENS, RAW_TEXT_COLUMNS
from pricepanel.operators.joins import broadcast_if_small
from pricepanel.operators.quantiles import global_position
from pricepanel.session import ensure_workers_import

META_MEMBER = "metadata.csv"
ARCHIVE_SCHEMA = [("archive_name", "string"), ("received_at", "timestamp"), ("content", "binary")]
# Lines and characters emitted at once.
CHUNK_LINES, CHUNK_CHARS = 10_000, 4 << 20
_MISSING = set(MISSING_TOKENS) | {""}


def fingerprint(archives: DataFrame) -> DataFrame:
    """SHA-256 of every delivered archive's bytes (one row per delivery row)."""
    return archives.select("archive_name", "received_at", F.sha2("content", 256).alias("sha256"))


def _data_member(archive: zipfile.ZipFile) -> tuple[str | None, str | None]:
    """(member name, None) for an archive with one data member, else (None, reason)."""
    members = [n for n in archive.namelist() if n.endswith(".csv") and n != META_MEMBER]
    if len(members) != 1:
        return None, "several data members" if members else "no data member"
    return members[0], None


def _open_text(archive: zipfile.ZipFile, member: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(member), "utf-8-sig", newline="")


def _check(content: bytes) -> tuple[str | None, str | None]:
    """As `_data_member`, after the member was read to its end once, so that none is emitted in part."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            member, reason = _data_member(archive)
            if member is None:
                return None, reason
            try:
                with _open_text(archive, member) as text:
                    while text.read(1 << 20):
                        pass
            except UnicodeDecodeError:
                return None, "not UTF-8"
            except Exception:  # whatever a damaged member makes the decompressor raise
                return None, "damaged data member"
            return member, None
    except Exception:  # the zip's own directory can't be read
        return None, "not a zip"


def _read_lines(content: bytes, member: str) -> Iterator[list[str | None]]:
    """The data lines of a member, in the order of ``RAW_TEXT_COLUMNS``."""
    csv.field_size_limit(sys.maxsize)
    with zipfile.ZipFile(io.BytesIO(content)) as archive, _open_text(archive, member) as text:
        reader = csv.reader(text)
        place = {name: i for i, name in enumerate(next(reader, []))}
        columns = [place.get(name, sys.maxsize) for name in RAW_TEXT_COLUMNS]
        for fields in filter(None, reader):  # a blank line is no record
            yield [None if i >= len(fields) or fields[i] in _MISSING else fields[i] for i in columns]


def unpack(deliveries: DataFrame, with_lines: bool = True) -> DataFrame:
    """What every delivery row holds: a row with line_no 0, and one per data line, from 1 on.

    The row 0 has the ``reason`` why the archive yields no lines, or NULL.  All columns but
    ``content`` are kept beside the text columns.
    """
    ensure_workers_import(deliveries.sparkSession)
    kept = [f for f in deliveries.schema if f.name != "content"]
    text_type = pa.string()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, numbers, reasons, lines, chars = [], [], [], [], 0

            def chunk() -> pa.RecordBatch:
                own = pa.Table.from_batches([batch]).select([f.name for f in kept]).take(pa.array(owners, pa.int64())).combine_chunks()
                columns = {f.name: own[f.name].combine_chunks() for f in kept} | {"line_no": pa.array(numbers, pa.int64()), "reason": pa.array(reasons, text_type)}
                return pa.record_batch(columns | {name: pa.array([line[i] for line in lines], text_type) for i, name in enumerate(RAW_TEXT_COLUMNS)})

            def add(number: int, reason: str | None, line: list[str | None]) -> None:
                owners.append(row)
                numbers.append(number)
                reasons.append(reason)
                lines.append(line)

            for row in range(batch.num_rows):
                content = batch.column("content")[row].as_py() or b""
                member, reason = _check(content)
                add(0, reason, [None] * len(RAW_TEXT_COLUMNS))
                for number, line in enumerate(_read_lines(content, member) if member and with_lines else (), start=1):
                    add(number, None, line)
                    chars += sum(map(len, filter(None, line)))
                    if len(lines) >= CHUNK_LINES or chars >= CHUNK_CHARS:
                        yield chunk()
                        owners, numbers, reasons, lines, chars = [], [], [], [], 0
            if lines:
                yield chunk()

    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    texts = ", ".join(f"{name} string" for name in RAW_TEXT_COLUMNS)
    return deliveries.mapInArrow(read, f"{own}, line_no bigint, reason string, {texts}")


def zip_csv_scan(archives: DataFrame) -> DataFrame:
    """One row per data line of each readable delivery row (header excluded)."""
    lines = unpack(archives.select("archive_name", "received_at", "content")).where("line_no > 0")
    return lines.select("archive_name", "received_at", "line_no", *RAW_TEXT_COLUMNS)


def rejects(unpacked: DataFrame) -> DataFrame:
    return unpacked.where("line_no = 0 AND reason IS NOT NULL").select("archive_name", "received_at", "sha256", "reason")


def rejected_archives(archives: DataFrame) -> DataFrame:
    """Deliveries that yield no rows, with the reason."""
    return rejects(unpack(archives.select("archive_name", "received_at", "content", F.sha2("content", 256).alias("sha256")), with_lines=False))


DELIVERY = ["archive_name", "received_at", "sha256"]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Name, time and hash of the latest delivery of each archive, with the number of its copies."""
    newest = F.max(F.struct("received_at", "sha256", "copies")).alias("d")
    return deliveries.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("copies")).groupBy("archive_name").agg(newest).select("archive_name", "d.*")


def counted_deliveries(archives: DataFrame) -> DataFrame:
    """Per archive name only the latest delivery, with its hash; byte-identical repeats count once.

    Names and hashes decide; the zips themselves are shuffled only where one came twice.
    """
    hashed = archives.select("archive_name", "received_at", "content", F.sha2("content", 256).alias("sha256"))
    latest = broadcast_if_small(latest_deliveries(hashed.drop("content")))
    once = hashed.join(latest.where("copies = 1"), DELIVERY, "left_semi")
    repeated = hashed.join(latest.where("copies > 1"), DELIVERY, "left_semi").dropDuplicates(DELIVERY)
    return once.unionByName(repeated)


def dataset_id_of(name_col: str = "archive_name") -> Column:
    return F.regexp_extract(F.col(name_col), r"^([0-9]+)", 1).try_cast("long")


PROVENANCE_COLUMNS = ["archive_name", "line_no", *RAW_TEXT_COLUMNS, "source_dataset_id", "source_file_sha256",
                      "ingested_at"]


def of_registered(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows whose archive name begins with a registered dataset id, which becomes ``source_dataset_id``."""
    ids = registry.select(F.col("dataset_id").alias("source_dataset_id")).distinct()
    return deliveries.withColumn("source_dataset_id", dataset_id_of()).join(broadcast_if_small(ids), "source_dataset_id", "left_semi")


def unpack_registered(archives: DataFrame, registry: DataFrame) -> DataFrame:
    """The counted deliveries of registered datasets, unpacked, with ``source_dataset_id``."""
    return unpack(of_registered(counted_deliveries(archives), registry))


def tagged_lines(unpacked: DataFrame, ingested_at) -> DataFrame:
    """The data lines of `unpack_registered` with archive hash and one ingest time for the run."""
    tagged = unpacked.where("line_no > 0").withColumn("ingested_at", F.lit(ingested_at).cast("timestamp"))
    return tagged.withColumnRenamed("sha256", "source_file_sha256").select(*PROVENANCE_COLUMNS, "received_at")


def provenance_tag(archives: DataFrame, registry: DataFrame, ingested_at) -> DataFrame:
    """Rows of the counted deliveries of registered datasets, with dataset id, archive hash and ingest time."""
    return tagged_lines(unpack_registered(archives, registry), ingested_at)


def status_of_datasets(outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per dataset id, registered or delivered: archives, usable ones and a status.

    ``outcomes`` has archive_name and ``usable`` for each archive.
    """
    per_id = outcomes.groupBy(dataset_id_of().alias("dataset_id")).agg(F.count("archive_name").alias("archives"), F.count_if("usable").alias("usable"))
    known = registry.select("dataset_id").where("dataset_id IS NOT NULL").distinct().withColumn("registered", F.lit(True))
    found = per_id.join(known, "dataset_id", "full").fillna(0, ["archives", "usable"])
    status = (F.when(F.col("registered").isNull(), "unregistered").when(F.col("archives") == 0, "missing")
              .when(F.col("usable") == 0, "rejected").otherwise("delivered"))
    return found.select("dataset_id", "archives", "usable", status.alias("status"))


def outcomes(unpacked: DataFrame) -> DataFrame:
    return unpacked.where("line_no = 0").select("archive_name", F.col("reason").isNull().alias("usable"))


def delivery_status(archives: DataFrame, registry: DataFrame) -> DataFrame:
    """Which datasets have a usable archive, by the latest delivery of each?"""
    return status_of_datasets(outcomes(unpack(counted_deliveries(archives), with_lines=False)), registry)


def manifest(unpacked: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered dataset: readable archives, rows read and the archives' hashes, from `unpack_registered`."""
    readable = F.col("reason").isNull() & (F.col("line_no") == 0)
    per = unpacked.groupBy(F.col("source_dataset_id").alias("dataset_id")).agg(
        F.count_if(readable).alias("archives"), F.count_if(F.col("line_no") > 0).alias("row_count"),
        F.sort_array(F.collect_set(F.when(readable, F.col("sha256")))).alias("sha256s"))
    none = F.array().cast("array<string>")
    return registry.select("dataset_id", "commodity").join(per, "dataset_id", "left").select(
        "dataset_id", "commodity", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("archives", "row_count")],
        F.coalesce("sha256s", none).alias("sha256s"))


def ingest_manifest(archives: DataFrame, registry: DataFrame) -> DataFrame:
    return manifest(unpack_registered(archives, registry), registry)


def numbered(lines: DataFrame, start_seq: int = 0) -> DataFrame:
    """Tagged lines with ``seq``: 1.. (plus ``start_seq``) in order of dataset id, received_at, archive name and line number."""
    placed = global_position(lines, ["source_dataset_id", "received_at", "archive_name", "line_no"], "seq")
    return placed.withColumn("seq", F.col("seq") + F.lit(start_seq))


def union_sources(archives: DataFrame, registry: DataFrame, ingested_at, start_seq: int = 0) -> DataFrame:
    """All tagged rows stacked and numbered in load order."""
    return numbered(provenance_tag(archives, registry, ingested_at), start_seq)

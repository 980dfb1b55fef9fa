"""Read and write WARC files (ISO 28500), with one ``record`` of raw bytes per row.

The reader and writer use Spark's text data source, so they work on any file system Spark supports,
never load a whole file into memory, and commit output exactly once even if tasks are retried.
"""

import base64
import gzip
import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chunked import SLICE_BYTES, slice_batches
from tillhouse.storage import change_file_extension

_VERSION_PREFIX = b"WARC/1."
_SEPARATOR = b"\n" + _VERSION_PREFIX
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_FIELD = re.compile(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)


@dataclass(frozen=True)
class Message:
    """A WARC record or embedded HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def from_head(cls, head: bytes, body: bytes) -> "Message":
        """Parse the start line and header fields, unfolding multi-line values."""
        first_line, _, header_text = head.decode(errors="replace").partition("\n")
        if "\n " in header_text or "\n\t" in header_text:
            header_text = _HEADER_FOLD.sub(" ", header_text)
        return cls(first_line.strip(), _FIELD.findall(header_text), body)

    def by_name(self) -> dict[str, str]:
        """Map each lowercased field name to its first value."""
        return {name.lower(): value.strip() for name, value in reversed(self.fields)}


def parse_record(record: bytes | None) -> Message | None:
    """Parse a WARC record. Return ``None`` if it is malformed or its Content-Length is wrong."""
    if (
        not record
        or not record.startswith(_VERSION_PREFIX)
        or not (span := _find_block_span(record))
    ):
        return None
    start, end = span
    if end > len(record) or record[end:].strip(b"\r\n"):
        return None
    return Message.from_head(record[:start], record[start:end])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC/1.1 record, omitting ``None`` fields and adding Content-Length."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: base32 SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a hex or base32 digest. Return ``None`` if it is absent or its algorithm unknown."""
    label, _, expected = (labelled_digest or "").lower().partition(":")
    if (algorithm := label.replace("-", "")) not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path into ``file`` and ``record`` columns.

    Records are delimited by their declared length, so a block may itself contain WARC text.
    Malformed data is emitted as a separate row, which :func:`parse_record` rejects, and reading
    resumes at the next version line. The same happens to a block that contains WARC text and spans
    two input splits of an uncompressed file.
    """

    def reassemble_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "fragment")
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        files, records, batch_bytes = [], [], 0
        for file, fragments in groupby(rows, itemgetter(0)):
            for record in _join_fragments(map(itemgetter(1), fragments)):
                files.append(file)
                records.append(record)
                if (batch_bytes := batch_bytes + len(record)) >= SLICE_BYTES:
                    yield pa.record_batch({"file": files, "record": records})
                    files, records, batch_bytes = [], [], 0
        if records:
            yield pa.record_batch({"file": files, "record": records})

    text_df = spark.read.text(
        path, lineSep=_SEPARATOR.decode(), recursiveFileLookup=True
    )
    fragments_df = text_df.select(
        "_metadata.file_path", F.col("value").cast("binary").alias("fragment")
    )
    return fragments_df.mapInArrow(reassemble_records, "file string, record binary")


def write_warc(records: DataFrame, output_dir: str, level: int = 6) -> None:
    """Write the ``record`` column to ``.warc.gz`` files in a new directory, skipping nulls.

    Each record is a separate gzip member, as random-access readers expect.
    """

    def compress_record(record: bytes) -> bytes:
        # The text writer appends a NUL separator to every row, which stands in for the member's
        # last byte (the high byte of its length). If that byte is nonzero, append an empty member.
        member = gzip.compress(record, level, mtime=0)
        return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[
            :-1
        ]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "record"):
            yield pa.record_batch(
                {"member": list(map(compress_record, batch["record"].to_pylist()))}
            )

    members_df = (
        records.select("record").dropna().mapInArrow(compress_batches, "member binary")
    )
    members_df.select(F.col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    change_file_extension(records.sparkSession, output_dir, ".txt", ".warc.gz")


def _find_block_span(record: bytes) -> tuple[int, int] | None:
    """Return the content block's start and end offsets, or ``None`` without a Content-Length."""
    start = record.find(_BLANK_LINE) + len(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(record, 0, start)
    return (start, start + int(length_match[1])) if length_match else None


def _join_fragments(fragments: Iterable[bytes]) -> Iterator[bytes]:
    """Reassemble records from a file split at every version line, including those inside blocks."""
    pending: deque[bytes] = deque()
    pending_bytes = 0
    for fragment in chain(fragments, [None]):
        if fragment is not None:
            pending.append(fragment)
            pending_bytes += len(fragment) + len(_SEPARATOR)
        while pending:
            span = _find_block_span(pending[0])
            end = span[1] if span else 0
            if fragment is not None and pending_bytes - len(_SEPARATOR) < end:
                break
            count = _count_fragments_to_offset(pending, end)
            record = _SEPARATOR.join(islice(pending, count))
            if span and len(record) >= end and not record[end:].strip(b"\r\n"):
                record = record[:end] + _BLANK_LINE
            else:
                record, count = pending[0], 1
            pending_bytes -= sum(
                len(pending.popleft()) + len(_SEPARATOR) for _ in range(count)
            )
            yield _VERSION_PREFIX + record if record[:1].isdigit() else record


def _count_fragments_to_offset(fragments: Iterable[bytes], offset: int) -> int:
    """Return how many fragments must be joined to reach ``offset``, or 1 if there are too few."""
    size = -len(_SEPARATOR)
    for count, fragment in enumerate(fragments, 1):
        if (size := size + len(_SEPARATOR) + len(fragment)) >= offset:
            return count
    return 1

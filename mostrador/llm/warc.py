"""Legacy web archives (ARC) converted to WARC.

An ARC archive starts with a version block that names the fields of its header lines: version 1 has five,
version 2 ten. A capture is one such line and the number of bytes that it declares. WARC wants more of each
record than ARC holds, so identifiers, times, types and digests are made up from what is there, always the
same for the same archive.

Archives are read twice, so no page is ever shuffled: first for a short description of each capture, from
which captures with equal payloads are found, then to write the records. Tasks hold one capture at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.common import staged
from mostrador.llm.files import new_file, open_file

# Fields of a header line by version of the archive. Addresses may hold spaces; the others don't.
ARC_FIELDS = {
    1: ["url", "ip", "date", "type", "length"],
    2: ["url", "ip", "date", "type", "code", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("path string, place long, record_id string, url string, date string, record_type string, "
           "payload_digest string, payload_bytes long, http map<string,string>")
RECORD = ("record_id string, record_type string, url string, date string, payload_digest string, payload_bytes long, "
          "refers_to string, http map<string,string>")
# Copies of a very common payload are spread over so many tasks.
SPREAD = 16


class Capture(NamedTuple):
    place: int
    fields: dict[str, str]
    block: bytes


def _unpacked(stream: io.BufferedReader) -> io.BufferedReader:
    """The stream's content, whether or not its records are compressed."""
    return io.BufferedReader(gzip.GzipFile(fileobj=stream)) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


def read_arc(stream: io.BufferedReader) -> Iterator[Capture]:
    """Captures of an ARC archive in order, the version block first, each with its place in the content.

    A capture cut off by the archive's end keeps the bytes that are there. Raises ``ValueError`` at a line that
    is no header line, because the declared lengths lead nowhere from there.
    """
    stream, names, place = _unpacked(stream), None, 0
    while line := stream.readline():
        here, place = place, place + len(line)
        if not line.strip():
            continue
        text = line.decode("utf-8", "surrogateescape").rstrip("\r\n")
        parts = text.rsplit(" ", len(names) - 1 if names else 1)
        if len(parts) != len(names or "12") or not re.fullmatch("[0-9]+", parts[-1]):
            raise ValueError(f"no header line at byte {here}: {text[:80]!r}")
        block = stream.read(int(parts[-1]))
        place += len(block)
        if names is None:
            # The version is the first number of the block; the line before it has that version's fields.
            names = ARC_FIELDS.get(int((re.match(rb"\s*([0-9]+)", block) or [b"", b"0"])[1]))
            parts = text.rsplit(" ", len(names) - 1) if names else []
            if not names or len(parts) != len(names):
                raise ValueError("no version block that names version 1 or 2")
        yield Capture(here, dict(zip(names, parts)), block)


def warc_date(stamp: str) -> str:
    """The time of a 14-digit stamp; missing digits count as the earliest time that they allow."""
    digits = re.match("[0-9]*", stamp)[0][:14]
    full = digits + "00000101000000"[len(digits):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def http_parts(block: bytes) -> tuple[bytes, dict[str, str]]:
    """Head of an HTTP response with its blank line, and the head's fields by lower-case name; none without one."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    head = block[:end.end()] if end else b""
    lines = head.decode("utf-8", "replace").splitlines()[1:]
    return head, {k.strip().lower(): v.strip() for k, found, v in (line.partition(":") for line in lines) if found}


def describe(archive: str, capture: Capture) -> dict:
    """What the WARC record of a capture says about it; ``archive`` is the name that the archive gives itself."""
    head, http = http_parts(capture.block)
    payload = memoryview(capture.block)[len(head):]
    url = capture.fields["url"].encode("utf-8", "surrogateescape").decode("utf-8", "replace")
    kind = ("warcinfo" if capture.place == 0 else "response" if head or url.startswith("dns:") else "resource")
    digest = hashlib.sha1(payload).digest()
    name = f"{archive} {capture.place} {url} {digest.hex()}"
    return {"place": capture.place, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", "url": url,
            "date": warc_date(capture.fields["date"]), "record_type": kind,
            "payload_digest": b32encode(digest).decode(), "payload_bytes": len(payload), "http": http, "head": head}


def described_captures(path: str) -> Iterator[tuple[dict, Capture]]:
    """Each capture of an archive with its description; ends with an ``error`` where the rest can't be read."""
    name = None
    with open_file(path) as stream:
        try:
            for capture in read_arc(stream):
                name = name or capture.fields["url"]
                yield describe(name, capture), capture
        except ValueError as error:
            yield {"error": str(error)}, None


def warc_record(told: dict, capture: Capture, original: dict | None = None) -> bytes:
    """The WARC record of a capture; with ``original`` it only points to the record that has the payload."""
    block, kind = (capture.block, told["record_type"]) if original is None else (told["head"], "revisit")
    fields = {"WARC-Type": kind, "WARC-Record-ID": told["record_id"], "WARC-Date": told["date"]}
    if kind == "warcinfo":
        fields |= {"WARC-Filename": told["url"].removeprefix("filedesc://"), "Content-Type": "text/plain"}
    else:
        content = "application/http;msgtype=response" if told["head"] else capture.fields["type"]
        fields |= {"WARC-Target-URI": told["url"], "WARC-IP-Address": capture.fields["ip"],
                   "WARC-Payload-Digest": f"sha1:{told['payload_digest']}", "Content-Type": content,
                   # Not a standard field: a record that only points elsewhere has no payload to measure.
                   "X-Payload-Length": told["payload_bytes"]}
    if original is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": original["record_id"],
                   "WARC-Refers-To-Target-URI": original["url"], "WARC-Refers-To-Date": original["date"]}
    fields["Content-Length"] = len(block)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields by lower-case name and block of each record of a WARC archive."""
    stream = _unpacked(stream)
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := stream.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip()
            yield fields, stream.read(int(fields["content-length"]))


def captures(archives: DataFrame) -> DataFrame:
    """One short row per capture of ``archives(path)``, without its content."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in CAPTURE.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            for told, capture in described_captures(path):
                if capture and told["record_type"] != "warcinfo":
                    rows.append(told | {"path": path})
                if len(rows) == 4096:
                    yield pd.DataFrame(rows)[names]
                    rows = []
            if rows:
                yield pd.DataFrame(rows)[names]

    return archives.select("path").mapInPandas(scan, CAPTURE)


def revisits(found: DataFrame, latest: Column, shortest: int) -> DataFrame:
    """Captures of ``found`` whose payload another one keeps, as ``path, place`` and the ``original``.

    Of equal payloads of at least ``shortest`` bytes, that with the greatest ``latest`` is the original; of
    several such, that of the last archive and place.
    """
    long = found.where(F.col("payload_bytes") >= shortest)
    last = F.struct(latest.alias("latest"), "path", "place")
    originals = (long.groupBy("payload_digest", "payload_bytes")
                 .agg(F.max_by(F.struct("path", "place", "record_id", "url", "date"), last).alias("original"), F.count("*").alias("n"))
                 .where("n > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    part = F.pmod(F.xxhash64("path", "place"), F.lit(SPREAD)).cast("int")
    return (long.withColumn("part", part).join(originals, ["payload_digest", "payload_bytes", "part"])
            .where("path != original.path OR place != original.place")
            .select("path", "place", F.struct("original.record_id", "original.url", "original.date").alias("original")))


def convert_archives(archives: DataFrame, folder: str, latest: Column | None = None, shortest: int = 1000) -> DataFrame:
    """Write a WARC archive into ``folder`` for each ARC archive of ``archives(path)``.

    Returns the manifest ``path, warc, n_records, error``. HTTP and DNS captures become responses, others
    resources, and the version block a ``warcinfo`` record. Payloads of at least ``shortest`` bytes are stored
    once: of equal ones the greatest ``latest`` (an expression over the columns of ``captures``, by default the
    capture's time) is kept and the others are revisits of it. Where an archive can't be read on, ``error`` says
    why and at which byte; the records before it are converted. No archives give an empty manifest.
    """
    archives = archives.select("path").where("path IS NOT NULL").distinct()
    found = staged(captures(archives.repartition(max(1, archives.count()))), "captures")
    pointed = revisits(found, F.col("date") if latest is None else latest, shortest)
    plan = staged(archives.join(pointed.groupBy("path").agg(F.collect_list(F.struct("place", "original")).alias("revisits")),
                                "path", "left"), "archive-plan")

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, pointers in zip(batch["path"], batch["revisits"]):
                originals = {} if pointers is None else {p["place"]: p["original"] for p in pointers}
                n, error = 0, None
                target, stream = new_file(folder, "archive", ".warc.gz")
                with stream:
                    for told, capture in described_captures(path):
                        if capture is None:
                            error = told["error"]
                            break
                        stream.write(gzip.compress(warc_record(told, capture, originals.get(capture.place)), 1, mtime=0))
                        n += 1
                yield pd.DataFrame({"path": [path], "warc": target, "n_records": n, "error": error})

    return staged(plan.repartition(max(1, plan.count())).mapInPandas(
        convert, "path string, warc string, n_records long, error string"), "archive-manifest")


def read_records(manifest: DataFrame) -> DataFrame:
    """Records of the WARC archives of ``manifest(warc)``, described from what the archives hold.

    Digests are lower-case hex. A payload that is there is measured and hashed again, and must agree with its
    record; ``warcinfo`` records are left out.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["warc"]):
            rows = []
            with open_file(path) as stream:
                for fields, block in read_warc(stream):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    head, http = http_parts(block)
                    digest, size = b32decode(fields["warc-payload-digest"].removeprefix("sha1:")), int(fields["x-payload-length"])
                    if fields["warc-type"] != "revisit":
                        payload = memoryview(block)[len(head):]
                        if (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
                            raise ValueError(f"{path}: the payload of {fields['warc-record-id']} is not what its record says")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"],
                                 digest.hex(), size, fields.get("warc-refers-to"), http))
                    if len(rows) == 4096:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names)

    names = [c.split()[0] for c in RECORD.split(", ")]
    return manifest.select("warc").repartition(max(1, manifest.count())).mapInPandas(read, RECORD)

"""Archives made up for the test: both header versions, odd captures, equal payloads and broken files."""

import gzip
import hashlib
import io

from pyspark.sql import functions as F

from mostrador.llm import warc

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, *captures, packed=False):
    fields = "URL IP-address Archive-date Content-type Archive-length" if version == 1 else (
        "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length")
    block = f"{version} 0 test\n{fields}\n".encode()
    more = "" if version == 1 else " 200 - - 0 a.arc"
    parts = [f"filedesc://a{version}.arc 0.0.0.0 19990102030405 text/plain{more} {len(block)}\n".encode() + block + b"\n"]
    parts += [f"{url} 1.2.3.4 {date} {kind}{more} {len(data)}\n".encode() + data + b"\n" for url, date, kind, data in captures]
    return b"".join(gzip.compress(p) if packed else p for p in parts)


def converted(spark, folder, files, **how):
    for name, data in files.items():
        (folder / name).write_bytes(data)
    manifest = warc.convert_archives(spark.createDataFrame([(str(folder / n),) for n in files], "path string"), str(folder / "out"), **how)
    return manifest, warc.read_records(manifest)


def test_captures_keep_their_content_in_both_versions(spark, tmp_path):
    odd = [("http://a/b c", "20010203040506", "text/html", HTTP + "é\n\nhttp://x 1 2 3 4\n".encode()),
           ("http://a/", "2001", "text/html", HTTP), ("dns:a", "20010203", "text/dns", b"a. 1 IN A 1.2.3.4\n"),
           ("ftp://a/f", "-", "application/octet-stream", bytes(range(256)) * 5000)]
    manifest, records = converted(spark, tmp_path, {"one": arc(1, *odd), "two": arc(2, *odd, packed=True)}, shortest=10 ** 9)
    assert [(r["n_records"], r["error"]) for r in manifest.collect()] == [(5, None)] * 2
    rows = records.collect()
    assert len({r["record_id"] for r in rows}) == 8
    payloads = [b[len(HTTP):] if b.startswith(HTTP) else b for *_, b in odd]
    want = {(u, d, k, hashlib.sha1(p).hexdigest(), len(p)) for (u, *_), d, k, p in zip(odd, (
        "2001-02-03T04:05:06Z", "2001-01-01T00:00:00Z", "2001-02-03T00:00:00Z", "0000-01-01T00:00:00Z"),
        ("response", "response", "response", "resource"), payloads)}
    assert {(r["url"], r["date"], r["record_type"], r["payload_digest"], r["payload_bytes"]) for r in rows} == want
    stored = [block for r in manifest.collect() for f, block in warc.read_warc(io.BufferedReader(io.BytesIO(
        open(r["warc"], "rb").read()))) if f["warc-type"] != "warcinfo"]
    assert sorted(stored) == sorted(2 * [b for *_, b in odd])


def test_equal_long_payloads_are_stored_once(spark, tmp_path):
    page = lambda at, body: (f"http://a/{at}", f"200101010000{at:02d}", "text/html", HTTP + body)
    same, short = b"x" * 1000, b"y" * 999
    _, records = converted(spark, tmp_path, {"one": arc(1, page(1, same), page(9, same), page(2, short), page(3, b"")),
                                             "two": arc(2, page(4, same), page(5, short), page(6, b""), page(7, b"z" * 1000))})
    rows = {r["url"]: r for r in records.collect()}
    kept = rows["http://a/9"]
    assert {u for u, r in rows.items() if r["record_type"] == "revisit"} == {"http://a/1", "http://a/4"}
    assert {r["refers_to"] for r in rows.values()} == {None, kept["record_id"]}
    assert rows["http://a/1"]["payload_bytes"] == 1000 and rows["http://a/1"]["payload_digest"] == kept["payload_digest"]
    assert rows["http://a/1"]["http"] == {"content-type": "text/html"}


def test_order_of_originals_is_up_to_the_caller_and_reruns_agree(spark, tmp_path):
    page = lambda at: (f"http://a/{at}", f"200101010000{at:02d}", "text/html", HTTP + b"x" * 1000)
    files = {"one": arc(1, page(1), page(2), page(3))}
    first, again = (sorted(map(str, converted(spark, tmp_path, files, latest=-F.col("date").substr(18, 2).cast("int"))[1].drop("http").collect()))
                    for _ in range(2))
    assert first == again and "'response', url='http://a/1'" in first[0] + first[1] + first[2]


def test_broken_and_missing_archives(spark, tmp_path):
    page = ("http://a/", "20010101000000", "text/html", HTTP + b"abc")
    files = {"cut": arc(1, page)[:-3], "junk": arc(1, page) + b"not a header\n", "none": b"", "text": b"hello\n",
             "new": arc(1, page).replace(b"1 0 test", b"7 0 test")}
    manifest, records = converted(spark, tmp_path, files)
    got = {r["path"].rsplit("/", 1)[1]: (r["n_records"], r["error"]) for r in manifest.collect()}
    assert got["cut"] == (2, None) and got["none"] == (0, None) and got["junk"][0] == 2 and "no header line" in got["junk"][1]
    assert got["text"][0] == 0 and "no header line" in got["text"][1] and "version" in got["new"][1]
    assert sorted(r["payload_bytes"] for r in records.collect()) == [1, 3]
    nothing = warc.convert_archives(spark.createDataFrame([(None, 1)], "path string, place int"), str(tmp_path / "no"))
    assert nothing.count() == 0 and warc.read_records(nothing).count() == 0

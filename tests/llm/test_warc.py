import hashlib

import pytest
from pyspark.sql import functions as F

from rillflow.llm import warc


def archive(version, bodies, name):
    """A made-up ARC archive; bodies may be null for content that is no HTTP response."""
    extra = "" if version == 1 else "200 - - 0 x.arc "
    about = f"{version} 0 test\nfields\n".encode()
    parts = [f"filedesc://{name} 0.0.0.0 20200101 text/plain {extra}{len(about)}\n".encode(), about]
    for i, body in enumerate(bodies):
        block = f"HTTP/1.0 200 OK\r\nX-N: {name[0]}{i}\r\n\r\n".encode() + body
        parts.append(f"\nhttp://h/{i} 1.2.3.4 20200102030405 text/html {extra}{len(block)}\n".encode() + block)
    return name, b"".join(parts)


def test_convert_write_and_read_back(spark, scratch_dir):
    same = "é\nWARC/1.0\r\n\r\n".encode() * 100
    bodies = {"a": [same, b"", b"\x00\xff\r\n\r", same], "b": [b"short", same, b"short"]}
    archives = spark.createDataFrame(
        [archive(1, bodies["a"], "a.arc"), archive(2, bodies["b"], "b.arc")], "archive string, content binary"
    ).repartition(2)
    number = F.regexp_extract("http_header", r"X-N: (\w+)", 1)
    records = warc.with_revisits(warc.convert(archives), number)
    warc.write_warc(records, f"{scratch_dir}/out")
    rows = {r.n: r for r in warc.read_warc(spark, f"{scratch_dir}/out").withColumn("n", number).collect()}
    assert len(rows) == 7
    for name, own in bodies.items():
        for i, body in enumerate(own):
            row = rows[f"{name}{i}"]
            revisit = body == same and row.n != "b1"
            assert row.record_type == ("revisit" if revisit else "response")
            assert row.refers_to == (rows["b1"].record_id if revisit else None)
            assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
            assert row.payload is None if revisit else bytes(row.payload) == body
            assert row.date == "2020-01-02T03:04:05Z"


def test_damaged_archives_are_reported():
    name, content = archive(1, [b"text"], "a.arc")
    with pytest.raises(ValueError, match="longer than the archive"):
        list(warc.parse_arc(name, content[:-1]))
    with pytest.raises(ValueError, match="no ARC header"):
        list(warc.parse_arc(name, content + b"\nrubbish line\n"))


def test_the_first_blank_line_ends_a_header():
    for end in (b"\r\n", b"\n"):
        header = b"HTTP/1.0 200 OK" + end + b"A: b" + end + end
        for payload in (b"<p>first</p>\r\n\r\n<p>second</p>", b"a\n\nb", b""):
            assert warc.split_response(header + payload) == (header, payload)
    assert warc.split_response(b"HTTP/1.0 204 None\r\n") == (b"HTTP/1.0 204 None\r\n", b"")

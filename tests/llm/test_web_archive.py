import base64
import hashlib
import io
import struct
import zipfile

import pytest

from closeloop.llm.web_archive import archive_pages, read_archives, stored_members


def test_pages_come_back_from_the_archives(spark, tmp_path):
    html = {1: "<p>one</p>", 2: None, 3: "", 4: "<p>one</p>", 5: "é" * 70000, 6: "<p>one</p>", 7: "a\r\n\r\nb", 8: ""}
    rows = [(i, f"http://a.test/{i}\nx" if i != 3 else None, h) for i, h in html.items()] + [(6, "again", "<p>one</p>"), (None, None, "without an id"), (None, None, "<p>one</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = archive_pages(pages, str(tmp_path / "store"))
    found = read_archives(packages, str(tmp_path / "store")).collect()
    assert len(found) == len(rows) == packages.agg({"records": "sum"}).first()[0]
    largest = {"<p>one</p>": 6, "": 8}
    for row in found:
        if row.page_id is None:
            continue
        text = html[row.page_id] or ""
        target = largest.get(text, row.page_id)
        assert (row.record_type, row.refers_to) == (("response", None) if target == row.page_id else ("revisit", target))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert row.payload_bytes == len(text.encode())
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == text.encode()
    assert read_archives(archive_pages(pages.where("false"), str(tmp_path / "none")), str(tmp_path / "none")).count() == 0


def test_members_of_plain_and_large_zip_files():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a.txt", b"first", zipfile.ZIP_STORED)
        package.writestr("b.txt", b"deflated", zipfile.ZIP_DEFLATED)
        with package.open("c.txt", "w", force_zip64=True) as member:
            member.write(b"third")
        package.comment = b"a comment"
    raw = file.getvalue()
    members = stored_members(io.BytesIO(raw), len(raw))
    assert {n: raw[a: a + k] for n, (a, k) in members.items()} == {"a.txt": b"first", "c.txt": b"third"}
    # The same file as one over 4 GB is written: all sizes and offsets in ZIP64 fields.
    start = raw.index(b"PK\x01\x02")
    at, size = members["a.txt"]
    name = b"a.txt"
    entry = struct.pack("<4s6H3L5H2L", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, 0xFFFFFFFF, 0xFFFFFFFF, len(name), 28, 0, 0, 0, 0, 0xFFFFFFFF) + name + struct.pack("<2H3Q", 1, 24, size, size, 0)
    end = struct.pack("<4sQ2H2L4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), start)
    tail = struct.pack("<4sLQL", b"PK\x06\x07", 0, start + len(entry), 1) + struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    large = raw[:start] + entry + end + tail
    assert stored_members(io.BytesIO(large), len(large)) == {"a.txt": (at, size)}
    with pytest.raises(ValueError):
        stored_members(io.BytesIO(b"no archive"), 10)

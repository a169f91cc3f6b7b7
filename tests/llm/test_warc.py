"""Archives: an exact round trip, and every way to cut a file into ranges."""

import base64
import hashlib
import io
import zlib

from reelstats.llm.warc import Members, archive, parse, record


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark):
    pages = [(1, "http://a/x y\r\n", "<p>é</p>"), (2, None, None), (3, "http://b", ""), (4, "http://c", "<p>é</p>"),
             (5, "http://d", "x\r\n\r\n" * 50_000), (5, "http://d", "x\r\n\r\n" * 50_000), (9, "http://e", "WARC/1.1\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS payload", "2 AS bytes")
    refers = {1: 4, 2: 3}
    want = sorted((i, len((h or "").encode()), sha1((h or "").encode()), "revisit" if i in refers else "response",
                   refers.get(i, 0)) for i, _, h in pages)
    assert sorted((*r[:4], r[4] or 0) for r in archive(frame).collect()) == want
    assert {r["record_type"] for r in archive(frame, least=10 ** 9).collect()} == {"response"}
    assert archive(frame.limit(0)).count() == 0


def test_every_record_belongs_to_one_range():
    parts, starts = b"", []
    for page in range(12):
        packer = zlib.compressobj(wbits=31)
        starts.append(len(parts))
        # A payload that holds the magic itself.
        parts += packer.compress(record(page, "u", b"\x1f\x8b\x08" * page + bytes(range(256)), None)) + packer.flush()
    for split in (7, 100, 333, len(parts)):
        found = [parse(x)[0] for at in range(0, len(parts), split)
                 for x in Members(io.BytesIO(parts), at, min(at + split, len(parts)), len(parts))]
        assert found == [str(p) for p in range(12)]

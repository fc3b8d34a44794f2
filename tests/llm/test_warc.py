"""Web archives: exact round trips, and what is recovered from archives that the tests damage on purpose."""

import hashlib
import re
import zlib

from riskflow.llm import warc


def made_up_pages():
    long = "<p>ä long page </p>" * 20
    return [(3, "http://a/1", long), (1, None, long), (7, "http://a/x\r\ny", long + "!"), (4, "u", None), (5, "u", ""), (6, "u", "short"),
            (8, "u", "short"), (9, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\x1f " * 9), (11, "u", long), (12, "u", "x" * 300_000),
            (13, "u", "y" * 100), (14, "u", "y" * 100), (15, "u", "z" * 99), (16, "u", "z" * 99)]


def test_pages_come_back_from_their_archives(spark, tmp_path):
    pages = made_up_pages()
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS payload")
    warc.write_archives(table.repartition(3), f"{tmp_path}/pages")
    got = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, f"{tmp_path}/pages").collect()}
    assert sorted(got) == sorted(i for i, _, _ in pages)
    same_as = {3: 1, 11: 1, 14: 13}
    for i, url, html in pages:
        payload, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.record_type == ("revisit" if i in same_as else "response")
        assert r.refers_to == (f"urn:page:{same_as[i]}" if i in same_as else None)
        assert r.payload == (None if i in same_as else payload)
        assert r.url == (re.sub(r"[\r\n]+", "%20", url) if url else None)
    warc.write_archives(table.where("false"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def records(compressed):
    out = []
    for i, _, html in made_up_pages():
        payload = (html or "").encode()
        record = warc._record(i, "u", payload, hashlib.sha256(payload).hexdigest(), None, "2024-01-01T00:00:00Z")
        out.append(zlib.compress(record, wbits=31) if compressed else record)
    return out


def ids(found):
    return [int(r.headers["warc-record-id"].strip("<>").rpartition(":")[2]) for r in found if r.kind]


def test_damaged_bytes_are_reported_and_the_rest_is_recovered():
    everything = [i for i, _, _ in made_up_pages()]
    for compressed in (True, False):
        parts = records(compressed)
        assert ids(warc.read_records(b"".join(parts))) == everything
        for k in range(len(parts)):
            before, hurt = b"".join(parts[:k]), bytearray(parts[k])
            hurt[-6] ^= 0x55  # in the payload or the checksum
            cases = [bytes(hurt), parts[k][:len(parts[k]) // 2], b"", b"\x1f\x8b\x08 noise WARC/1.1 noise", bytes(50)]
            for damage in cases:
                found = list(warc.read_records(before + damage + b"".join(parts[k + 1:])))
                left = everything[:k] + everything[k + 1:]
                if not compressed and len(made_up_pages()[k][2] or "") < 10 and damage == cases[0]:
                    continue  # without a payload the flipped byte lies in the HTTP head, which has no digest
                assert ids(found) == left
                gaps = [(r.start, r.end) for r in found if r.kind is None]
                assert gaps == ([(len(before), len(before) + len(damage))] if damage else [])

"""Dictionaries of web archives with long records."""

import random
import struct

from quayside.llm import warc


def test_long_first_records_leave_room_for_a_dictionary(tmp_path):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(3000)]
    payloads = [" ".join(draw.choices(words, k=k)).encode() for k in [330_000, *[80_000] * 4, *[300] * 200]]
    records = (warc.warc_record(i, "http://a", payload, None, "2020-01-01T00:00:00Z") for i, payload in enumerate(payloads))
    path, count = warc.write_archive(records, str(tmp_path))
    with open(path, "rb") as archive:
        assert struct.unpack("<I", archive.read(4))[0] == warc.DICTIONARY_FRAME
    assert count == len(payloads)
    assert [block.partition(b"\r\n\r\n")[2] for _, block in warc.read_archive(path)] == payloads


def test_an_archive_of_three_records_has_a_dictionary(tmp_path):
    payloads = [b"<p>one</p>", b"", b"<p>three</p>"]
    path, count = warc.write_archive((warc.warc_record(i, None, p, None, "2020-01-01T00:00:00Z") for i, p in enumerate(payloads)), str(tmp_path))
    with open(path, "rb") as archive:
        assert struct.unpack("<I", archive.read(4))[0] == warc.DICTIONARY_FRAME
    assert count == 3 and [block.partition(b"\r\n\r\n")[2] for _, block in warc.read_archive(path)] == payloads

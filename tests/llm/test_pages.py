import hashlib
import struct

import pytest
import zstandard

from tests.conftest import scale_dir
from wxroll.llm import html_text, warc

# Made-up pages in the shapes that web authors leave: open tags, notices, comments and link lists.
PROSE = "A long sentence, with commas, that goes on for quite a while before it ends."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        (f"<nav>Home</nav><article><h1>Title</h1><p>{PROSE}<p>Short.</article><footer>Us</footer>", f"Title\n\n{PROSE}\n\nShort."),
        (f"<div class='content'><p>{PROSE}<br>Next\n line</p></div><div id=comments><p>{PROSE}</p></div>", f"{PROSE} Next line"),
        (f"<body><div class='cookie-notice'>{PROSE}</div><main><section><p>{PROSE}</section><section>End</section></main>", f"{PROSE}\n\nEnd"),
        (f"<article><p>{PROSE}</p><form>Mail <input></form><aside>More</aside><script>x='</p>'</script></article>", PROSE),
        (f"<body><form id=aspnetForm><input name=a><div><p>{PROSE}</p><p>{PROSE}</p></div></form><div class=footer>{PROSE * 3}</div>", f"{PROSE}\n\n{PROSE}"),
        (f"<div class='page has-sidebar'><article><p>{PROSE}</p></article><div class=sidebar>{PROSE}</div></div>", PROSE),
        (f"<div class='sidebar-layout'><article><p>{PROSE}</p></article></div><div id=comments><p>{PROSE * 4}</p></div>", PROSE),
        (f"<div class=overlay><main><p>{PROSE}</p></main></div><div class=cookies><p>{PROSE * 4}</p></div>", PROSE),
        (f"<div><p>{PROSE}</p></div><div id=comments><article class=comment><p>{PROSE * 4}</p></article></div>", PROSE),
        (f"<article><div class='elementor-widget elementor-widget-text-editor'><div class=elementor-widget-container><p>{PROSE}</p></div></div></article>", PROSE),
        (f"<article><p>{PROSE}</p><div class=side-by-side><p>{PROSE}</p></div><div class=widget><p>{PROSE}</p></div></article>", f"{PROSE}\n\n{PROSE}"),
        ("<ul><li><a href=x>one</a><li><a href=y>two</a></ul>", "one\n\ntwo"),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_deep_nesting_and_long_pages():
    assert html_text.main_text("<div>" * 5000 + PROSE) == PROSE
    assert len(html_text.main_text(f"<article>{f'<p>{PROSE}' * 20000}")) == 20000 * (len(PROSE) + 2) - 2


def test_every_page_has_a_row(spark):
    pages = spark.read.parquet(f"{scale_dir('odd')}/pages.parquet")
    found = html_text.run_main_text(spark, scale_dir("odd")).collect()
    assert len(found) == pages.count()
    assert all(r.n_chars == len(r.text) for r in found)


def expected_records(rows, min_bytes=0):
    first = {}
    for page_id, html in rows:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    for page_id, html in rows:
        payload = (html or "").encode()
        refers = first.get(html or "")
        refers = None if refers == page_id or len(payload) < min_bytes else refers
        yield page_id, "response" if refers is None else "revisit", refers, len(payload), warc.digest(payload)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archives_round_trip(spark, tmp_path, min_bytes):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{scale_dir('odd')}/pages.parquet").collect()]
    rows += [(9_000_001, "same"), (9_000_002, "same"), (9_000_003, "longer page"), (9_000_004, "longer page"), (9_000_004, "longer page"), (None, "longer page"), (9_000_005, None), (9_000_006, "")]
    table = spark.createDataFrame([(i, "http://x/\r\n", html, 1) for i, html in rows], "page_id long, url string, html string, sha1 long")
    warc.write_archives(table, f"file://{tmp_path}/w", min_revisit_bytes=min_bytes, file_bytes=100_000)
    found = warc.read_archives(spark, f"file://{tmp_path}/w").collect()
    assert sorted(map(str, expected_records(rows, min_bytes))) == sorted(str((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)) for r in found)
    payloads = {hashlib.sha1((html or "").encode()).digest() for _, html in rows}
    assert payloads == {hashlib.sha1(r.payload).digest() for r in found if r.payload is not None}


def test_damaged_records_are_refused():
    record = warc.pack_record(1, "http://x/", b"payload", None, "2025-01-01T00:00:00Z")
    assert warc.unpack_record(record)["payload"] == b"payload"
    for damaged in (record[:-1], record.replace(b"payload\r", b"pay1oad\r"), record.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            warc.unpack_record(damaged)
    with pytest.raises(ValueError):
        list(warc.read_frames(b"\x28\xb5\x2f\xfd\x04"))


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records as crawlers write them: an older version, other ids, no payload digest, a compressed dictionary."""
    rows = [("warcinfo", "application/warc-fields", b"software: made-up\r\n"), ("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>Hi")]
    records = []
    for number, (kind, content, block) in enumerate(rows):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
        records.append(head.encode() + block + b"\r\n\r\n")
    known = zstandard.train_dictionary(4096, [records[i % 2] + hashlib.sha256(b"%d" % i).hexdigest().encode() * 3 for i in range(2000)])
    packed = zstandard.ZstdCompressor().compress(known.as_bytes())
    encoder = zstandard.ZstdCompressor(dict_data=known)
    for content in (packed, known.as_bytes()):
        data = struct.pack("<II", warc.DICTIONARY_MAGIC, len(content)) + content + b"".join(map(encoder.compress, records))
        (tmp_path / "crawl.warc.zst").write_bytes(data)
        found = warc.read_archive_files(spark, f"file://{tmp_path}/crawl.warc.zst").orderBy("record_id").collect()
        assert [(r["record_id"], r["page_id"], r["payload"]) for r in found] == [("<urn:uuid:0>", None, rows[0][2]), ("<urn:uuid:1>", None, b"<p>Hi")]
        assert found[1]["payload_digest"] == warc.digest(b"<p>Hi")


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/w")
    assert warc.read_archives(spark, f"file://{tmp_path}/w").count() == 0

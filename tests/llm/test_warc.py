import hashlib
import re
import struct

import pytest
import zstandard

from propstar.llm import jobs, jobs_sql, warc_format
from propstar.llm.warc import read_warc, restore_pages, write_warc
from propstar.llm.warc_format import Page
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, get_data_dir, rows, create_df, utc

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2025-07-01T00:00:00Z"


def write_and_read_warc(spark, output_dir, records, **options):
    write_warc(
        with_clashing_columns(create_df(spark, PAGES_SCHEMA, records)).repartition(3),
        str(output_dir),
        utc(2025, 7, 1),
        **options,
    )
    return read_warc(spark, str(output_dir))


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, as_if_large, tmp_path
):
    # The first payload is crafted to look like the start of another WARC record.
    texts = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "é" * 500,
        "x" * 999,
        *EDGE_CASE_TEXTS,
    ]
    records = [
        (i - 9, f"https://a.example/{i}", html) for i, html in enumerate(texts * 3)
    ]
    records += [
        records[1],
        records[-1],
        (records[1][0], "https://a.example/other", "y" * 2_000),
    ]
    captures_df = write_and_read_warc(
        spark, tmp_path, [*records, (None, None, "é" * 500)], file_bytes=2_000
    )

    expected = []
    for page_id, _, html in records:
        payload = (html or "").encode()
        response_id = (
            max(other_id for other_id, _, other_html in records if other_html == html)
            if len(payload) >= 1_000
            else page_id
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (
                page_id,
                *type_and_reference,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
            )
        )
    assert_rows(
        captures_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
        ),
        expected,
    )
    assert_rows(
        restore_pages(captures_df),
        [(page_id, url, html or "") for page_id, url, html in records],
    )


def test_files_start_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    html_template = f"<html><nav>{generate_text(0, 200)}</nav><p>{{}}</p></html>"
    records = [
        (i, f"https://a.example/{i}", html_template.format(generate_text(i, 20)))
        for i in range(300)
    ]
    size_with_dictionary = size_without_dictionary = 0
    for page_id, file_name, offset in rows(
        write_and_read_warc(spark, tmp_path, records), "page_id", "file", "offset"
    ):
        content = (tmp_path / file_name).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dictionary_size])
        )
        frame_header = zstandard.get_frame_parameters(content[offset:])
        assert (magic, frame_header.dict_id, frame_header.has_checksum) == (
            0x184D2A5D,
            dictionary.dict_id(),
            True,
        )

        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(content[offset:])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            records[page_id][2].encode() + b"\r\n\r\n"
        )
        size_with_dictionary += len(content) - offset - len(decompressor.unused_data)
        size_without_dictionary += len(zstandard.compress(record))
    assert size_with_dictionary < size_without_dictionary / 2


def test_null_and_malicious_urls_do_not_corrupt_headers(spark, tmp_path):
    # The second URL simulates a CRLF header injection.
    records = [(1, None, "a"), (2, "https://a.example/é b\r\nWARC-Type: revisit", "b")]
    expected = [
        (1, "urn:page:1"),
        (2, "https://a.example/%C3%A9%20b%0D%0AWARC-Type:%20revisit"),
    ]
    assert_rows(
        write_and_read_warc(spark, tmp_path, records)
        .filter("record_type = 'response'")
        .select("page_id", "url"),
        expected,
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert rows(write_and_read_warc(spark, tmp_path, [])) == []


def test_revisit_references_record_id_of_original_response():
    response = warc_format.page_record(Page(9, "https://a.example/9", b"same"), DATE)
    revisit = warc_format.page_record(
        Page(1, "https://a.example/1", b"same", 9, "https://a.example/9"), DATE
    )
    assert re.findall(rb"WARC-Refers-To: (\S+)", revisit) == re.findall(
        rb"WARC-Record-ID: (\S+)", response
    )
    assert b"same" not in revisit


def test_detects_corrupt_and_truncated_records():
    # Both inputs are deliberately corrupted: one has a modified payload, the other is truncated.
    record = warc_format.page_record(Page(1, None, b"original"), DATE)
    with pytest.raises(ValueError, match="digest"):
        warc_format.parse_capture(record.replace(b"original", b"tampered"))
    with pytest.raises(ValueError, match="cut off"):
        list(warc_format.read_records(zstandard.compress(record)[:-5]))


def test_job_matches_reference_sql(spark):
    assert_job_matches_sql(
        jobs.archived_pages(spark, get_data_dir("sf0.01")), jobs_sql.ARCHIVE_RECORDS
    )

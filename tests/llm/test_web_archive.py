import base64
import gzip
import hashlib

import pytest

from tallydock.llm.queries import archived_pages
from tallydock.llm.warc_records import decode_page, encode_page

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_rejects_truncated_record():
    # Simulate corruption by truncating a valid record.
    record = gzip.decompress(
        encode_page(1, None, b"payload", None, "2024-08-21T00:00:00Z")
    )
    with pytest.raises(ValueError, match="whole"):
        decode_page(gzip.compress(record[:-5]))

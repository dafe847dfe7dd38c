"""Archive extraction tests. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
import zipfile

from tallydock.plans.intake.mail import ingest_mail_full
from tallydock.runtime.scratch import materialize
from tallydock.sources import archives
from tests.support.made_up_intake import sender


def make_zip_of_zeros(**sizes_mib: int) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, size in sizes_mib.items():
            with archive.open(name, "w") as member:
                member.writelines(size * [bytes(2**20)])
    return buffer.getvalue()


def unpacked(spark, files, root):
    files_df = materialize(
        spark.createDataFrame(files, "name string, payload binary"), "files"
    )
    return archives.unpack_archives(files_df, "name", str(root))


def test_large_member_is_streamed_to_disk(tmp_path):
    payload = make_zip_of_zeros(large=200)
    tracemalloc.start()
    ((*_, inline_payload, spill_path, size, _),) = archives._extract_members(
        str(tmp_path), "zip", payload
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        inline_payload is None
        and spill_path.startswith(str(tmp_path))
        and size == 200 * 2**20
    )
    assert peak_bytes < 4 * archives.MAX_INLINE_BYTES

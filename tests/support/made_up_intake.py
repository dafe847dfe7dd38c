"""Rules, drop files and emails for the intake tests. All names, addresses and malformed content are synthetic."""

import gzip
import io
import json
import tarfile
import zipfile
from datetime import UTC, datetime
from email.message import EmailMessage
from pathlib import Path

from tallydock.operators.delivery import read_unfiled_deliveries
from tallydock.sinks.store import TableStore
from tests.support.plain_intake import digest
from tests.support.tables import make_records, make_share_file, write_tables


def make_rule_rows(*entries: tuple) -> list[dict]:
    """Build ``intake_rules`` rows from (kind, owner, document) tuples, serializing only dicts and lists to JSON."""
    return [
        {
            "rule_id": rule_id,
            "rule_kind": kind,
            "rule_owner": owner,
            "rule_json": (
                json.dumps(document) if isinstance(document, dict | list) else document
            ),
        }
        for rule_id, (kind, owner, document) in enumerate(entries)
    ]


def provider(
    cadence: str | None,
    paths: list[tuple],
    patterns: dict | None = None,
    checksum_enabled: bool = False,
) -> dict:
    return {
        "default_prefix": cadence,
        "checksum_activated": checksum_enabled,
        "patterns": [
            {"pattern": pattern, "prefix": prefix}
            for pattern, prefix in (patterns or {}).items()
        ],
        "paths": [
            {"source_path": folder, "destination_folders": list(destinations)}
            for folder, *destinations in paths
        ],
    }


def sender(*rules: tuple) -> list[dict]:
    return make_records("pattern destination", *rules)


def drop(file_id: int, name: str, content: str = "x", folder: str = "in") -> dict:
    return make_share_file(file_id, "drop", folder, name, content)


def make_ledger_file(file_id: int, owner: str, content: str | bytes = "") -> dict:
    return make_share_file(file_id, "ledger", owner, "taken.csv", content)


def compose_email(
    from_address: str | None, *attachments: tuple[str, bytes]
) -> EmailMessage:
    message = EmailMessage()
    if from_address:
        message["From"] = from_address
    message.set_content("Figures attached.")
    for name, content in attachments:
        message.add_attachment(
            content, maintype="application", subtype="octet-stream", filename=name
        )
    return message


def make_mail_row(
    message_id: int, message: EmailMessage | bytes, seen: bool = False
) -> dict:
    received_at = datetime(2021, 1, 10, 23, 30, tzinfo=UTC)
    return {
        "message_id": message_id,
        "received_at": received_at,
        "seen": seen,
        "raw_message": bytes(message),
    }


def make_zip(*paths: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in paths:
            archive.writestr(path, "" if path.endswith("/") else path)
    return buffer.getvalue()


def make_tar(*paths: str) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        symlink = tarfile.TarInfo("link")
        symlink.type = tarfile.SYMTYPE
        archive.addfile(symlink)
        for path in paths:
            entry = tarfile.TarInfo(path)
            entry.size = len(path)
            archive.addfile(entry, io.BytesIO(path.encode()))
    return buffer.getvalue()


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def assert_delivered(
    store: TableStore, output_dir: Path, expected: dict[tuple[str, str], bytes]
) -> None:
    """Assert that exactly the expected payloads were delivered by (destination, name), as files or in the table."""
    unfiled = {row[:2]: row.payload for row in read_unfiled_deliveries(store).collect()}
    assert unfiled.items() <= expected.items()
    expected_files = {
        str(Path(f"./{'/'.join(target)}")): expected[target]
        for target in expected.keys() - unfiled
    }
    assert read_files_recursively(output_dir) == expected_files and len(
        expected_files
    ) > 5 * len(unfiled)


def write_edge_case_tables(folder: Path) -> str:
    """Write input tables that cover the edge cases of every intake rule."""
    weekly_rule = provider("Weekly", [("in", "out")])
    rules = make_rule_rows(
        ("folder", "Ann", weekly_rule),
        (
            "folder",
            "Ann",
            provider(
                "Undefined",
                [("in", "a", "b"), ("in", "b", None), ("gone", "a"), (None, "a")],
                {"stock": "Monthly", "sales": "Weekly", "free": None, None: "Weekly"},
                True,
            ),
        ),
        *(
            ("folder", "Ann", invalid_rule)
            for invalid_rule in (
                None,
                "",
                "null",
                "[]",
                json.dumps(weekly_rule)[:-1],
                json.dumps(weekly_rule) + "}",
                str(weekly_rule),
                {"default_prefix": 7},
                {"checksum_activated": "true"},
                {"paths": {}},
                {"patterns": ["sales"]},
                {"paths": [{"destination_folders": [1]}]},
            )
        ),
        ("folder", "Anna", provider("Daily", [("in", "b"), ("hold",)], {"": "Weekly"})),
        ("folder", "No ledger", weekly_rule),
        ("folder", "Idle", {}),
        (
            "mail",
            "a@example.com",
            sender(
                ("sales", "d1"),
                (".zip", "d2"),
                ("sales", "d1"),
                (" Stock ", "d3"),
                (None, "d4"),
                ("logo", None),
            ),
        ),
        ("mail", "a@example.com", {"pattern": "", "destination": "object"}),
        ("mail", "a@example.com", sender((1, "number"))),
        ("mail", "All@example.com", sender(("", "d1"))),
        ("mail", "none@example.com", []),
    )
    names = [
        "sales_W30.csv",
        "sales_W31.csv",
        "sales_W31é.csv",
        "stock.csv",
        "notes.txt",
        "free 5231__.csv",
        ".free",
        " sales, 2024-12-30",
        "sales Sales 12.csv",
        "sales_W29.csv",
        "stock_W27.csv",
        "stock_W1" + "x" * 240,
    ]
    files = [
        drop(file_id, name, "x" * (file_id % 3))
        for file_id, name in enumerate(names, start=1)
    ]
    files += [
        drop(20, "sales_W2.csv", folder="hold"),
        drop(21, "sales_W30é.csv", folder="in/sub"),
    ]
    files += [
        make_ledger_file(
            30,
            "Ann",
            f"sales_W30.csv,{digest(b'x')}\r\n\n ,abc\n sales_W29.csv , {digest(b'x')} ,more",
        ),
        make_ledger_file(31, "Ann", b"sales_W30.csv\nbad\xff\xe2\x82.csv,\n"),
        make_ledger_file(32, "Anna"),
        make_ledger_file(33, "Without rules", "old.csv"),
    ]

    forwarded_email = compose_email('"Sales, Team" <a@example.com>')
    forwarded_email.add_attachment(
        compose_email("other@example.com", ("sales été (1).csv", b"inner")),
        filename="fwd.eml",
    )
    raw_email = (
        b"From: Sales, Team <All@example.com>\r\nContent-Type: multipart/mixed; boundary=b\r\n\r\n"
        b'--b\r\nContent-Type: text/csv; name="no disposition.csv"\r\n\r\n1\r\n'
        b'--b\r\nContent-Type: text/csv; name="sales_SEM31.csv"\r\nContent-Disposition: inline\r\n\r\n\r\n'
        b'--b\r\nContent-Disposition: attachment; filename="=?utf-8?b?w6k=?=\r\n =?iso-8859-1?q?t=E9?="\r\n'
        b"Content-Transfer-Encoding: quoted-printable\r\n\r\na=3Db\r\n"
        b'--b\r\nContent-Disposition: attachment; filename="raw \xc3\xa9"\r\n\r\n\xff\xfe\r\n--b--\r\n'
    )
    attachments = [
        (
            "sales_W32.zip",
            make_zip(
                "a.csv",
                "d/",
                "d/b.csv",
                "d/e/c.csv",
                "e/a.csv",
                "../up.csv",
                "inner.zip",
            ),
        ),
        ("sales.gz.csv.gz", gzip.compress(b"1")),
        (
            "sales_W31.tar.gz",
            make_tar("d/t.csv", "/abs.csv", "d/../../up.csv", "d/e/f/..g"),
        ),
        ("sales_W30.data.csv .dat", b"2"),
        ("sales_W34.csv", b"3"),
        ("sales_W35.zip", b""),
        ("sales_20240902.csv", b"4"),
        ("logo.png", b"5"),
        ("sales cut.tar.gz", make_tar("t.csv")[:-4]),
        ("sales empty.gz", b""),
        ("nothing.zip", make_zip()),
        ("sales_W27.ZIP", make_zip("a.csv")),
    ]
    mail_rows = [
        make_mail_row(1, compose_email("a@example.com", *attachments)),
        make_mail_row(2, compose_email("a@example.com", ("sales.csv", b"newer"))),
        make_mail_row(
            3, compose_email("a@example.com", ("sales.csv", b"handled")), seen=True
        ),
        make_mail_row(4, compose_email("A@example.com", ("sales.csv", b""))),
        make_mail_row(5, compose_email("none@example.com", ("sales.csv", b""))),
        make_mail_row(6, compose_email(None, ("../sales.csv", b""))),
        make_mail_row(7, forwarded_email),
        make_mail_row(8, raw_email),
        make_mail_row(9, raw_email),
        make_mail_row(10, b""),
        make_mail_row(11, b"\x00\xff garbled"),
    ]
    tracker_rows = make_records(
        "row_id tab_name received highlighted row_label senders patterns",
        (1, "24W31", None, None, "Anna", " DATA@EXAMPLE.COM; b@example.com", "STOCK"),
        (2, "24W31", True, False, "Ann", "a@example.com", None),
        (3, "24W31", False, False, "Ann", "x\nall@example.com", None),
        (4, "24W33", False, None, "Ann - mensuel", None, "sales"),
        (5, "24W33", None, False, "Ann ", "a@example.com", "weekly sales"),
        (6, "24W33", False, False, " ", "", ""),
        (7, "24W01", False, False, "Ann", None, None),
        (8, "24W34", False, False, "Ann", None, None),
        (9, "23W10", False, False, "Ann", None, None),
        (10, "24W30", False, False, "Ann", None, None),
        (11, "24W12", False, False, None, None, None),
    )
    return write_tables(
        folder,
        intake_rules=rules,
        share_files=files,
        mail_messages=mail_rows,
        tracker_rows=tracker_rows,
    )

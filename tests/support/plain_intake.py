"""Plain-Python reference implementation of folder and mail intake, for a run date of 21 August 2024."""

import email
import email.policy
import gzip
import io
import json
import re
import tarfile
import zipfile
from datetime import date
from functools import cache
from hashlib import sha256
from types import SimpleNamespace

from tests.support.tables import read_files, read_rows

_RULE_SCHEMAS = {
    "folder": {
        "default_prefix": str,
        "patterns": [{"pattern": str, "prefix": str}],
        "checksum_activated": bool,
        "requires_manual_config": bool,
        "paths": [{"source_path": str, "destination_folders": [str]}],
    },
    "mail": [{"pattern": str, "destination": str}],
}

WEEK_RULES = {
    "folder": ("token", "range", "span", "us_date", "date"),
    "basic_folder": ("token", "sales", "date"),
    "mail": ("token", "range", "span", "us_date", "iso_date", "compact", "default"),
    "basic_mail": ("token", "compact", "default"),
}


def digest(payload: bytes) -> str:
    return sha256(payload).hexdigest()


def clean_file_name(name: str) -> str:
    return "".join(filter(str.isascii, name))


def _try_make_date(year, month, day) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def _parse_ymd_or_dmy(text: str) -> date | None:
    if text.isdigit():
        return (
            text >= "2023" and _try_make_date(text[:4], text[4:6], text[6:])
        ) or _try_make_date(text[4:], text[2:4], text[:2])
    parts = text.split("-")
    return (
        _try_make_date(*(parts if len(parts[0]) == 4 else parts[::-1]))
        if len(parts) == 3
        else None
    )


def parse_week_from_name(name: str, style: str) -> tuple:
    """Return (rule, week, prefix) for a file name, or (None, None, None) if no rule matches."""
    weeks, next_year_rules = {"default": 33}, set()
    if match := re.search(
        "(?:W|S|SEM)([0-9][0-9]?)" if style == "basic_mail" else "[WS]([0-9][0-9]?)",
        name,
    ):
        weeks["token"] = int(match[1])
    if match := re.search(r"Sales\s(\d\d?)", name, re.A):
        weeks["sales"] = int(match[1])
    if (match := re.search(r"(\d{4})\d\d_(\d{4})(\d\d)", name, re.A)) and match[
        1
    ] == match[2]:
        weeks["range"] = int(match[3])
    if (span := re.search(r"\d\d\.\d\d\sau\s(\d\d)\.(\d\d)", name, re.A)) and (
        day := _try_make_date(2024, span[2], span[1])
    ):
        weeks["span"] = day.isocalendar().week
    match = re.search(r"(\d\d)-(\d\d)-(\d\d)", name, re.A)
    if (
        match
        and not (span and style == "folder")
        and (day := _try_make_date("20" + match[3], match[1], match[2]))
    ):
        weeks["us_date"] = day.isocalendar().week - 1
    if (match := re.search(r"(\d{4})-(\d\d)-(\d\d)(?!\d)", name, re.A)) and (
        day := _try_make_date(*match.groups())
    ):
        weeks["iso_date"] = day.isocalendar().week
    dates_by_rule = {
        "compact": [
            _try_make_date(*parts)
            for parts in re.findall(r"(\d{4})([01]\d)([0-3]\d)", name, re.A)
        ],
        "date": map(
            _parse_ymd_or_dmy,
            re.findall(
                r"\d{4}-?[01]\d-?[0-3]\d|\d\d-?[01]\d-?(?:19|20)\d\d", name, re.A
            ),
        ),
    }
    for rule, days in dates_by_rule.items():
        if day := next(filter(None, days), None):
            weeks[rule] = day.isocalendar().week
            next_year_rules |= {rule} if day.isocalendar().year > day.year else set()
    rule = next((rule for rule in WEEK_RULES[style] if rule in weeks), None)
    return (
        (rule, weeks[rule], f"{2024 + (rule in next_year_rules)}52{weeks[rule]:02}__")
        if rule
        else (None, None, None)
    )


def _matches_schema(value, schema) -> bool:
    if value is None:
        return True
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _matches_schema(value.get(name), subschema)
            for name, subschema in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_schema(item, schema[0]) for item in value
        )
    return isinstance(value, schema)


def parse_rule(entry: dict):
    try:
        value = json.loads(entry["rule_json"] or "")
    except ValueError:
        return None
    return value if _matches_schema(value, _RULE_SCHEMAS[entry["rule_kind"]]) else None


def _get_latest_valid_rules(tables_dir: str, kind: str) -> dict:
    entries = [
        entry
        for entry in read_rows(tables_dir, "intake_rules")
        if entry["rule_kind"] == kind
    ]
    return {
        e["rule_owner"]: (e["rule_id"], parse_rule(e))
        for e in entries
        if parse_rule(e) is not None
    }


def _filter_complete_items(items: list | None, *required_keys: str) -> list[dict]:
    return [
        item
        for item in items or []
        if item and all(item.get(key) is not None for key in required_keys)
    ]


@cache
def providers(tables_dir: str) -> dict[str, SimpleNamespace]:
    return {
        name: SimpleNamespace(
            rule_id=rule_id,
            cadence=rule.get("default_prefix"),
            checksums=bool(rule.get("checksum_activated")),
            patterns=[
                (item["pattern"], item.get("prefix") or "")
                for item in _filter_complete_items(rule.get("patterns"), "pattern")
            ],
            routes={
                (path["source_path"], destination)
                for path in _filter_complete_items(rule.get("paths"), "source_path")
                for destination in [
                    d for d in path.get("destination_folders") or [] if d is not None
                ]
                or [None]
            },
        )
        for name, (rule_id, rule) in _get_latest_valid_rules(
            tables_dir, "folder"
        ).items()
    }


@cache
def senders(tables_dir: str) -> dict[str, tuple[int, list[tuple[str, str]]]]:
    return {
        name: (
            rule_id,
            [
                (item["pattern"], item["destination"])
                for item in _filter_complete_items(rule, "pattern", "destination")
            ],
        )
        for name, (rule_id, rule) in _get_latest_valid_rules(tables_dir, "mail").items()
    }


@cache
def ledgers(tables_dir: str) -> dict[str, dict[str, list]]:
    """Return the checksum of every ledger line, grouped by provider and file name."""
    ledgers_by_provider = {}
    for file in read_files(tables_dir, "ledger"):
        ledger = ledgers_by_provider.setdefault(file["folder"], {})
        for line in file["payload"].decode(errors="replace").split("\n"):
            name, checksum, *_ = (field.strip() for field in (line + ",").split(","))
            if name:
                ledger.setdefault(name, []).append(checksum or None)
    return ledgers_by_provider


@cache
def classified_files(tables_dir: str) -> list[SimpleNamespace]:
    providers_by_folder, rows = {}, []
    for name, provider in providers(tables_dir).items():
        for folder, _ in provider.routes:
            providers_by_folder.setdefault(folder, {})[name] = provider
    for file in read_files(tables_dir, "drop"):
        for name, provider in providers_by_folder.get(
            file["folder"], {None: None}
        ).items():
            row = SimpleNamespace(
                **file,
                provider=name,
                rules=provider,
                clean_name=clean_file_name(file["file_name"]),
            )
            if provider is None or name not in ledgers(tables_dir):
                row.verdict = "no_ledger" if provider else "unwatched"
            elif provider.patterns and not any(
                pattern in row.clean_name for pattern, _ in provider.patterns
            ):
                row.verdict = "no_pattern"
            else:
                row.verdict = (
                    "known" if row.clean_name in ledgers(tables_dir)[name] else "new"
                )
            rows.append(row)
    return rows


def _flag_latest_copies(
    copies: list[SimpleNamespace], sort_key
) -> list[SimpleNamespace]:
    latest = {
        (copy.destination, copy.target): sort_key(copy)
        for copy in sorted(copies, key=sort_key)
    }
    return [
        SimpleNamespace(
            **vars(copy), kept=latest[copy.destination, copy.target] == sort_key(copy)
        )
        for copy in copies
    ]


@cache
def folder_copies(tables_dir: str, style: str = "folder") -> list[SimpleNamespace]:
    prefixes = {"Weekly": "20245233__", "Monthly": "_MONTHLY_"}
    copies = []
    for file in (
        file for file in classified_files(tables_dir) if file.verdict == "new"
    ):
        rule, _, prefix = parse_week_from_name(file.clean_name, style)
        if prefix is None and file.rules.cadence == "Undefined":
            prefix = next(
                (
                    prefixes.get(c, "")
                    for pattern, c in file.rules.patterns
                    if pattern in file.clean_name
                ),
                "",
            )
        elif prefix is None:
            prefix = prefixes.get(file.rules.cadence)
        copies += [
            SimpleNamespace(
                **vars(file),
                destination=destination,
                rule=rule,
                target=prefix + file.clean_name,
            )
            for folder, destination in file.rules.routes
            if folder == file.folder and destination is not None and prefix is not None
        ]
    return _flag_latest_copies(copies, lambda copy: copy.file_id)


@cache
def messages(tables_dir: str) -> list[SimpleNamespace]:
    parsed_messages = []
    for row in read_rows(tables_dir, "mail_messages"):
        message = email.message_from_bytes(
            row["raw_message"], policy=email.policy.default
        )
        sender = message["from"].addresses[-1].addr_spec if message["from"] else None
        parts = [
            p
            for p in message.walk()
            if not p.is_multipart() and "content-disposition" in p and p.get_filename()
        ]
        files = [
            SimpleNamespace(
                key=(row["message_id"], attachment_no),
                sender=sender,
                name=part.get_filename(),
                safe_name="".join(
                    c if c.isalnum() or c in "._- " else "_"
                    for c in part.get_filename()
                ),
                payload=part.get_payload(decode=True),
            )
            for attachment_no, part in enumerate(parts, start=1)
        ]
        parsed_messages.append(SimpleNamespace(**row, sender=sender, attachments=files))
    return parsed_messages


def attachments(tables_dir: str, unseen_only: bool = True) -> list[SimpleNamespace]:
    return [
        a
        for message in messages(tables_dir)
        if not (unseen_only and message.seen)
        for a in message.attachments
    ]


def routes(tables_dir: str, attachment: SimpleNamespace) -> list[str]:
    _, rules = senders(tables_dir).get(attachment.sender, (None, []))
    return [
        destination for pattern, destination in rules if pattern in attachment.safe_name
    ]


def is_deferred(attachment: SimpleNamespace) -> bool:
    rule, week, _ = parse_week_from_name(attachment.safe_name, "mail")
    return week > 33 and rule != "compact"


def extract_members(attachment: SimpleNamespace) -> list[tuple]:
    """Return (member number, name, status, bytes) for each file in the attachment."""
    name = attachment.safe_name
    payload = attachment.payload
    if not name.endswith((".zip", ".gz")):
        return [
            (
                0,
                name.replace(".dat", "").rstrip(" ") if name.endswith(".dat") else name,
                "ok",
                payload,
            )
        ]
    try:
        if name.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(payload))
            members = [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
        elif name.endswith(".tar.gz"):
            archive = tarfile.open(fileobj=io.BytesIO(gzip.decompress(payload)))
            members = [
                (entry.name, archive.extractfile(entry).read())
                for entry in archive
                if entry.isfile()
            ]
        else:
            return [
                (0, name.replace(".gz", ""), "ok", gzip.decompress(payload or b"?"))
            ]
    except Exception:
        return [(0, name, "corrupt", None)]
    rows = []
    for member_no, (path, content) in enumerate(members, start=1):
        segments = path.split("/")
        if segments[0] == "" or ".." in segments:
            rows.append((member_no, path, "unsafe", None))
        elif name.endswith(".zip") and len(segments) > 2:
            rows.append((member_no, path, "too_deep", None))
        else:
            rows.append(
                (
                    member_no,
                    segments[-1] if name.endswith(".zip") else path,
                    "ok",
                    content,
                )
            )
    return rows


def expected_mail_copies(tables_dir: str, style: str) -> list[SimpleNamespace]:
    copies = [
        SimpleNamespace(
            **vars(a),
            destination=destination,
            target=parse_week_from_name(a.safe_name, style)[2] + a.safe_name,
        )
        for a in attachments(tables_dir)
        for destination in set(routes(tables_dir, a))
    ]
    return _flag_latest_copies(copies, lambda copy: copy.key)


def provider_cell(copy: SimpleNamespace) -> tuple[str, str]:
    if copy.target.startswith("_MONTHLY_"):
        return "24W33", copy.provider + " - mensuel"
    return (
        "24W" + (re.findall("52([0-9][0-9])__", copy.target) or ["33"])[0],
        copy.provider,
    )


@cache
def tabs(tables_dir: str) -> dict[str, list[dict]]:
    rows_by_tab = {}
    for row in read_rows(tables_dir, "tracker_rows"):
        rows_by_tab.setdefault(row["tab_name"], []).append(row)
    return rows_by_tab


def get_rows_received_from_providers(tables_dir: str, style: str) -> set[int]:
    matches = str.__eq__ if style == "folder" else str.__contains__
    received_row_ids = set()
    for tab, label in set(map(provider_cell, folder_copies(tables_dir, style))):
        rows = [
            row for row in tabs(tables_dir).get(tab, []) if row["row_label"] is not None
        ]
        received_row_ids.update(
            [row["row_id"] for row in rows if matches(row["row_label"], label)][:1]
        )
    return received_row_ids


def get_rows_received_from_senders(tables_dir: str) -> set[int]:
    def contains(cell, text):
        return text.strip().lower() in (cell or "").strip().lower()

    deliveries = {
        ("24W" + copy.target[6:8], copy.sender)
        for copy in expected_mail_copies(tables_dir, "basic_mail")
    }
    return {
        row["row_id"]
        for tab, sender in deliveries
        for row in tabs(tables_dir).get(tab, [])
        if contains(row["senders"], sender)
        and any(contains(row["patterns"], p) for p, _ in senders(tables_dir)[sender][1])
    }


def expected_tracker_rows(tables_dir: str, received_row_ids: set[int]) -> list[tuple]:
    return [
        (
            (row["row_id"], row["tab_name"], True, True, True)
            if row["row_id"] in received_row_ids
            else (
                row["row_id"],
                row["tab_name"],
                row["received"],
                row["highlighted"],
                False,
            )
        )
        for row in read_rows(tables_dir, "tracker_rows")
    ]

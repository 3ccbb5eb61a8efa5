"""Reference implementations of the seller feed file and topic message queries."""

import csv
import io
import json

from shelfscope.schemas import LISTING_FIELDS
from shelfscope.sources.feeds import FIELD_ALIASES
from tests.brute_force.text import WHITESPACE, first, load_json
from tests.helpers import read_rows

csv.field_size_limit(2**30)


def read_csv(content):
    rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), newline=""))
        if row
    ]
    header = rows[0] if rows else []
    return header, [dict(zip(header, row, strict=False)) for row in rows[1:]]


def get_field_value(record, name):
    value = record.get(name)
    text = value if value is None or isinstance(value, str) else json.dumps(value)
    return (text or "").strip(WHITESPACE) or None


def verdict(content):
    header, records = read_csv(content)
    missing_columns = ", ".join(sorted(set(LISTING_FIELDS) - set(header)))
    invalid_count = sum(
        not (
            get_field_value(row, "product_url")
            and get_field_value(row, "product_current_price")
        )
        for row in records
    )
    status = (
        "missing_columns"
        if missing_columns
        else "empty" if not records else "invalid_rows" if invalid_count else "valid"
    )
    return status, missing_columns, len(records), invalid_count


def read_csv_feed_files(data_dir):
    return [
        file
        for file in read_rows(data_dir, "feed_files")
        if file["file_format"] == "csv"
    ]


def validate_feed_files(data_dir):
    return [
        (file["file_id"], file["feed"], *verdict(file["content"]))
        for file in read_csv_feed_files(data_dir)
    ]


def get_published_listings(data_dir):
    """Return (file ID, raw listing) pairs for the records in valid CSV files, with sequential listing IDs."""
    listings = []
    for file in read_csv_feed_files(data_dir):
        for record in (
            read_csv(file["content"])[1]
            if verdict(file["content"])[0] == "valid"
            else []
        ):
            fields = {name: get_field_value(record, name) for name in LISTING_FIELDS}
            seller = fields["product_seller"] or "unknown_seller"
            metadata = {
                "listing_id": len(listings),
                "seller": seller,
                "datetimezone": file["landed_at"],
            }
            listings.append((file["file_id"], metadata | fields))
    return listings


def encode(fields):
    encoded = bytearray()
    for field in fields:
        if field is None:
            encoded.append(0)
            continue
        encoded.append(2)
        zigzag_length = 2 * len(field.encode())
        while zigzag_length > 127:
            encoded.append(zigzag_length & 127 | 128)
            zigzag_length >>= 7
        encoded += bytes([zigzag_length]) + field.encode()
    return bytes(encoded)


def decode(value, field_count=len(LISTING_FIELDS)):
    stream, fields = io.BytesIO(value or b""), []
    try:
        while len(fields) < field_count:
            tag, zigzag_length, shift, has_more = stream.read(1)[0], 0, 0, True
            while tag == 2 and has_more:
                byte = stream.read(1)[0]
                zigzag_length, shift, has_more = (
                    zigzag_length | (byte & 127) << shift,
                    shift + 7,
                    byte > 127,
                )
            field_bytes = stream.read(min(zigzag_length // 2, len(value)))
            if tag not in (0, 2) or 2 * len(field_bytes) != zigzag_length:
                return None
            fields.append(field_bytes.decode() if tag else None)
    except (IndexError, UnicodeDecodeError):
        return None
    return None if stream.read() else fields


def publish_listing_messages(data_dir):
    return [
        (file_id, listing["seller"], encode(listing[name] for name in LISTING_FIELDS))
        for file_id, listing in get_published_listings(data_dir)
    ]


def stream_bronze_ingest(data_dir):
    for message in read_rows(data_dir, "listing_messages"):
        if fields := decode(message["message_value"]):
            seller = (
                None
                if message["message_key"] is None
                else message["message_key"].decode(errors="replace")
            )
            yield message["message_id"], seller, message["broker_time"], *fields


def parse_file_records(file):
    json_options = {"parse_int": str, "parse_float": str}
    if file["file_format"] == "csv":
        return read_csv(file["content"])[1]
    if file["file_format"] == "jsonl":
        values = [
            load_json(line, **json_options) for line in file["content"].split("\n")
        ]
    else:
        values = (
            load_json(file["content"], **json_options)
            if file["file_format"] == "json"
            else None
        )
    return (
        [value for value in values if isinstance(value, dict)]
        if isinstance(values, list)
        else []
    )


def iter_conformed_records(data_dir):
    for file in read_rows(data_dir, "feed_files"):
        for record in parse_file_records(file):
            alias_groups = (
                [field, *FIELD_ALIASES.get(field, ())] for field in LISTING_FIELDS
            )
            yield file, [
                first(*(get_field_value(record, name) for name in candidates))
                for candidates in alias_groups
            ]


def conform_feed_records(data_dir):
    return [
        (file["file_id"], file["feed"], *fields)
        for file, fields in iter_conformed_records(data_dir)
    ]

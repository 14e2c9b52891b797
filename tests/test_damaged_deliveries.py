"""Fuzz the parsers against Python's ``json`` and ``csv`` modules using randomly corrupted synthetic files."""

import csv
import json
import random

from clipworks.sources import deliveries
from clipworks.sources.tables import TableCollection
from tests.made_up import timestamp_at
from tests.support import assert_same_rows, write_collection


def generate_corrupted_texts(text, alphabet, n=3000):
    rng = random.Random(0)
    for _ in range(n):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 1, 1, 2, rng.randrange(len(text))])
        yield text[:start] + "".join(rng.choices(alphabet, k=rng.randrange(3))) + text[
            end:
        ]


def create_inbox_df(spark, data_dir, kind, bodies):
    files = [(n, kind, timestamp_at(0), body) for n, body in enumerate(bodies)]
    return TableCollection(spark, write_collection(data_dir, inbox_files=files))[
        "inbox_files"
    ]


def value_or_empty(value, expected_type):
    return value if isinstance(value, expected_type) else expected_type()


def parse_json_or_empty(body, expected_type):
    try:
        return value_or_empty(json.loads(body), expected_type)
    except ValueError:
        return expected_type()


def int_list_or_none(value):
    return (
        value
        if isinstance(value, list) and all(type(item) is int for item in value)
        else None
    )


def test_corrupted_annotation_files(spark, tmp_path):
    valid_json = '[{"gloss":"a\\u00e9","instances":[{"bbox":[1,2],"video_id":"07"},null,{"x":{"y":[]},"bbox":[]}]},{}]'
    bodies = list(generate_corrupted_texts(valid_json, '[]{}",:1. \\'))
    expected = [
        (
            file_no,
            entry_pos,
            pos,
            int_list_or_none(value_or_empty(item, dict).get("bbox")),
        )
        for file_no, body in enumerate(bodies)
        for entry_pos, entry in enumerate(parse_json_or_empty(body, list))
        for pos, item in enumerate(
            value_or_empty(value_or_empty(entry, dict).get("instances"), list)
        )
        if item is not None
    ]
    parsed_df = deliveries.get_accepted_rows(
        deliveries.parse_annotation_instances(
            create_inbox_df(spark, tmp_path, "annotations", bodies)
        )
    )
    assert_same_rows(parsed_df.select("file_no", "entry_pos", "pos", "bbox"), expected)


def test_corrupted_index_files(spark, tmp_path):
    valid_json = '{"1":{"action":[7,1,9],"subset":"val"},"11":{"action":[]},"":null,"1":{"action":[8]}}'
    bodies = list(generate_corrupted_texts(valid_json, '[]{}",:1. \\'))
    expected = [
        (
            file_no,
            video_id,
            pos,
            int_list_or_none(value_or_empty(entry, dict).get("action")),
        )
        for file_no, body in enumerate(bodies)
        for pos, (video_id, entry) in enumerate(parse_json_or_empty(body, dict).items())
    ]
    parsed_df = deliveries.get_accepted_rows(
        deliveries.parse_index_entries(
            create_inbox_df(spark, tmp_path, "index", bodies)
        )
    )
    assert_same_rows(parsed_df.select("file_no", "video_id", "pos", "action"), expected)


def test_corrupted_manifest_lines(spark, tmp_path):
    def parse_fields(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    lines = list(
        generate_corrupted_texts(
            '42,val,"[3, 1]",3,1,43,"[2]","a ""b"", c",True', '", \\#\t\0'
        )
    )
    records = [
        (line_no, parse_fields(line))
        for line_no, line in enumerate(lines, start=1)
        if line
    ]
    expected = [
        (n, True, r[1] or None, r[7] or None) if len(r) == 9 else (n, False, None, None)
        for n, r in records
    ]
    parsed_df = deliveries.parse_manifest_lines(
        create_inbox_df(spark, tmp_path, "manifest", ["\n".join(["header", *lines])])
    )
    assert_same_rows(
        parsed_df.select("line_no", "ok", "subset", "tensor_path"), expected
    )

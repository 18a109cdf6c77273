import json

from mastmeter.operators.decode import decode
from mastmeter.operators.metering import filter_valid_timestamps
from mastmeter.schemas import MESSAGE_SCHEMA
from mastmeter.sources.export import Export
from tests.awkward import MALFORMED_PAYLOADS
from tests.support import assert_rows, make_df, get_physical_plan

ESCAPED_TEXT = 'cafe\N{COMBINING ACUTE ACCENT}\n"\N{GRINNING FACE}"'

VALID_PAYLOADS = {
    b'{"timestamp":5,"app":"a","id":"u","antenna_id":"x","bytes":7}': (
        5,
        "a",
        "u",
        "x",
        7,
    ),
    b' {\n"bytes" : 7, "antenna_id":"x",\t"id":"u","app":"a","timestamp":5}\n': (
        5,
        "a",
        "u",
        "x",
        7,
    ),
    b"{}": (None,) * 5,
    b'{"timestamp":null,"bytes":null,"app":""}': (None, "", None, None, None),
    b'{"radio":{"id":"cell","bytes":"x"},"Bytes":1.5,"_faulty_text":"x","id":" U "}': (
        None,
        None,
        " U ",
        None,
        None,
    ),
    json.dumps({"app": ESCAPED_TEXT}).encode(): (None, ESCAPED_TEXT, None, None, None),
    b'{"antenna_id":4107,"id":123456789012345678901234}': (
        None,
        None,
        "123456789012345678901234",
        "4107",
        None,
    ),
    b'{"timestamp":-9223372036854775808,"bytes":9223372036854775807}': (
        -(2**63),
        None,
        None,
        None,
        2**63 - 1,
    ),
}

# Additional cases for the decoder tests.
# These payloads are synthetic and intentionally malformed.
EXTRA_MALFORMED_PAYLOADS = [
    b"12",
    b'"text"',
    b'{"bytes":true}',
    b'{"bytes":[1]}',
    b'{"bytes":1e3}',
    b'{"bytes":NaN}',
    b'{"a":1,}',
]


def decode_payloads(spark, payloads):
    return decode(make_df(spark, "value binary", [(payload,) for payload in payloads]))


def test_decodes_top_level_fields_of_valid_payloads(spark):
    assert_rows(
        decode_payloads(spark, VALID_PAYLOADS),
        [(payload, *fields, True) for payload, fields in VALID_PAYLOADS.items()],
    )


def test_malformed_payload_yields_one_row_with_null_fields(spark):
    payloads = MALFORMED_PAYLOADS + EXTRA_MALFORMED_PAYLOADS
    assert_rows(
        decode_payloads(spark, payloads),
        [(payload, *(None,) * len(MESSAGE_SCHEMA), False) for payload in payloads],
    )


def test_filters_do_not_duplicate_json_parsing(spark, awkward_export):
    messages_df = filter_valid_timestamps(
        decode(Export(spark, awkward_export).records), "id", "bytes"
    )
    assert get_physical_plan(messages_df).count("from_json(") == 1

"""Tests for flattening, staging and loading JSON files. The malformed files are synthetic."""

import pytest
from nightbook.operators import flatten
from nightbook.operators.flatten import ACCOUNT_LAYOUT, HOLDING_LAYOUT
from nightbook.reports.feed_files import audit_files, detect_schema_drift
from nightbook.schemas import ACCOUNTS, FEED_FILES, HOLDINGS, STG_ACCOUNTS, STG_HOLDINGS
from tests.builders import (
    EARLIER_TIMESTAMP,
    document,
    make_table_df,
    values,
)


def make_feed_files(spark, texts, kind="accounts"):
    metadata = {"kind": kind, "exported_at": EARLIER_TIMESTAMP}
    rows = [
        {"file_id": n, "file_text": text, **metadata} for n, text in enumerate(texts)
    ]
    return make_table_df(spark, FEED_FILES, rows)


def test_values_are_staged_as_plain_text(spark):
    cases = {
        r'" aé\n- "': " aé\n- ",
        '"[1]"': "[1]",
        '"1.0"': "1.0",
        '"1.5E3"': "1.5E3",
        "1.10": "1.1",
        "100.0": "100",
        "0.00000001": "0.00000001",
        "1e2": "100",
        "-2.5E-9": "-0.0000000025",
        "1.5e25": "15000000000000000000000000",
        "77777777777777777777777": "77777777777777777777777",
        "1234567890" * 5: "1234567890" * 5,
        "-0." + "1234567890" * 5: "-0." + "1234567890" * 4 + "123456789",
        "1" * 40 + ".000": "1" * 40,
        f'"a, {"7" * 45}, b"': f"a, {'7' * 45}, b",
        "true": "true",
        "null": None,
        "[1]": None,
        '{"a": 1}': None,
        '1, "name": 2': "2",
    }
    texts = [document({"name": "?"}).replace('"?"', value) for value in cases]
    staged = values(
        flatten.flatten_accounts(make_feed_files(spark, texts)),
        "file_id",
        "account_name",
    )
    assert staged == list(enumerate(cases.values()))


def test_malformed_elements_still_produce_records(spark):
    text = document(
        None,
        5,
        {"Entity_ID": 1, "columns": [1]},
        {"entity_id": 4, "columns": {"pcs": "x"}},
    )
    records_df = flatten.flatten_accounts(make_feed_files(spark, [text]))
    expected = [(1, None, None), (2, None, None), (3, None, None), (4, "4", "x")]
    assert values(records_df, "record_no", "entity_id", "pcs") == expected


def test_accounts_without_children_yield_no_positions_but_count_toward_parent_no(spark):
    childless = [
        {"name": "A"},
        {"children": None},
        {"children": []},
        {"children": {"entity_id": 1}},
        None,
    ]
    files_df = make_feed_files(
        spark,
        [document(*childless, {"name": 77, "children": [{"entity_id": 8}, None]})],
    )
    columns = "parent_no", "child_no", "account_number", "entity_id"
    assert values(flatten.flatten_holdings(files_df), *columns) == [
        (6, 1, "77", "8"),
        (6, 2, "77", None),
    ]
    parsed_df = flatten.parse_documents(files_df, HOLDING_LAYOUT)
    assert parsed_df.select(flatten.record_count(HOLDING_LAYOUT)).first()[0] == 2


def test_field_paths_can_be_overridden(spark):
    files_df = make_feed_files(
        spark, [document({"columns": {"pcs": "standard", "_custom_17": "own"}})]
    )
    assert values(
        flatten.flatten_accounts(files_df, {"pcs": "columns._custom_17"}), "pcs"
    ) == [("own",)]
    with pytest.raises(ValueError, match="no field colour"):
        flatten.flatten_accounts(files_df, {"colour": "columns.colour"})


def test_audit_distinguishes_malformed_empty_and_duplicate_files(spark):
    valid = document({"entity_id": 1}, {"entity_id": "x"})
    malformed = [
        None,
        "",
        " ",
        "<html>",
        valid[:-1],
        valid + " junk",
        valid + valid,
        valid + "]",
        valid + ", 5",
        valid + ', "key": 5',
        valid + ',"end of the document"] junk',
        valid + '], "key": [5',
        valid.replace("1", "0" + "1" * 40),
        "{'a': 1}",
        "[NaN]",
    ]
    empty = [
        "null",
        "[]",
        "5",
        f"[{valid}]",
        '{"errors": []}',
        '{"data": 1}',
        document().replace("[]", "{}"),
    ]
    empty.append(document())
    audit = values(
        audit_files(make_feed_files(spark, [valid, valid, *malformed, None, *empty]))
    )
    expected = [("ok", 2, 1, None), ("ok", 2, 1, 0)]
    expected += [("unreadable", 0, 0, None)] * (len(malformed) + 1) + [
        ("no_records", 0, 0, None)
    ] * len(empty)
    assert [row[1:] for row in audit] == expected


def test_schema_drift_counts_missing_null_and_nested_fields(spark):
    text = document(
        {"columns": {"pcs": None, "Pcs": "{}"}},
        {"columns": {"pcs": []}},
        {"columns": {}},
        {},
    )
    drift_df = detect_schema_drift(make_feed_files(spark, [text])).drop(
        "kind", "exported_at"
    )
    assert values(drift_df) == [("Pcs", 1, 0, 0, 3, False), ("pcs", 2, 1, 1, 2, True)]

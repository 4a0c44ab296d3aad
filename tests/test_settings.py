"""Tests for settings flattening and validation. The malformed documents are synthetic."""

import json
from pathlib import Path

import pytest

from millrace.plans.settings import jobs, queries
from millrace.plans.settings.documents import Setting, SettingsTemplate
from tests.comparison import assert_same_rows

TEMPLATE = SettingsTemplate(
    (
        Setting("a.weeks", "number"),
        Setting("a.b.on", "boolean"),
        Setting("max", "null"),
        Setting("name", "string"),
    )
)


def make_settings_files(**documents):
    return [
        {"path": f"settings/{name}.json", "content": text.encode()}
        for name, text in documents.items()
    ]


def test_flatten_extracts_leaf_values_at_any_depth(spark, mill):
    nested_json = '{"d":' * 20_000 + "1e2" + "}" * 20_000
    document = (
        '{"a": " x ", "b.c": true, "b": {"c": null, "none": {}}, "": "", "d": %s}'
        % nested_json
    )
    flattened_df = queries.settings_flatten(
        spark, mill(inbox_files=make_settings_files(one=document, empty="{}")).folder
    )
    assert_same_rows(
        flattened_df.drop("path").collect(),
        [
            ("", "a", "string", " x ", None),
            ("b", "c", "boolean", "true", None),
            ("b", "c", "null", None, None),
            ("", "", "string", "", None),
            (".".join("d" * 20_000), "d", "number", None, 100.0),
        ],
    )


def test_flatten_rejects_malformed_json_non_objects_arrays_and_duplicate_keys(
    spark, mill
):
    files = make_settings_files(
        a='{"a": {"b": []}}', b='{"a": 1', c="7", d='{"a": NaN}', e="{} {}", f=""
    )
    files += make_settings_files(
        g='{"a": [1], "a": 2}', h='{"a": {}, "\\u0061": 2}', i='{"a": 1,}', j="{,}"
    )
    files += make_settings_files(
        k='{"a": 01}', m='{"a": "\t"}', n='{"a": truer}', o='{"a": {}}}'
    )
    rows = queries.settings_flatten(spark, mill(inbox_files=files).folder).collect()
    assert_same_rows(
        rows, [(file["path"], None, None, "rejected", None, None) for file in files]
    )


def test_validation_writes_only_valid_documents_cast_to_template_types(mill, out):
    files = make_settings_files(
        valid='{"a": {"weeks": " 1,200 ", "b.on": " No "}, "max": "NULL", "name": 7}',
        wrong='{"a.weeks": 1, "a": {"weeks": true, "b": {"on": 2}}, "max": 0, "Name": ""}',
        broken="{",
    )
    errors_df = jobs.validate_settings(mill(inbox_files=files), out, TEMPLATE)
    expected = [(name, "mistyped") for name in ["a.weeks", "a.b.on", "max"]]
    expected += [
        ("a.weeks", "duplicate"),
        ("name", "missing"),
        ("Name", "unexpected"),
        ("", "rejected"),
    ]
    assert_same_rows(errors_df.select("setting", "problem").collect(), expected)
    output_json = "".join(
        file.read_text() for file in Path(out, "valid_documents").glob("*.json")
    )
    expected_settings = {
        "a": {"weeks": 1200, "b": {"on": False}},
        "max": None,
        "name": "7",
    }
    assert json.loads(output_json) == {
        "path": "settings/valid.json",
        "settings": expected_settings,
    }


@pytest.mark.parametrize(
    "extra", [Setting("a", "string"), Setting("max", "null"), Setting("x", "list")]
)
def test_invalid_template_raises_value_error(extra):
    with pytest.raises(ValueError):
        SettingsTemplate((*TEMPLATE.settings, extra))

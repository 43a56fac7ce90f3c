"""Tests for XML extraction. All payloads, including the corrupted ones, are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_type

from tests import brute_force as bf
from tests.support import messages, payload
from thermoledger.functions import markup
from thermoledger.operators.readings import parse_messages


def fields(payloads):
    return markup.xml_fields.func(pa.array(payloads, pa.string())).to_pylist()


def paths(payloads):
    results = markup.xml_paths.func(pa.array(payloads, pa.string())).to_pylist()
    return [
        path_counts and {entry["path"]: entry["occurrences"] for entry in path_counts}
        for path_counts in results
    ]


def test_elements_match_at_any_depth_in_document_order():
    text = """<?xml version="1.0"?><z xmlns="urn:made-up"><wind><value unit="mps">9</value></wind>
        <temperature><a><value unit='celsius'> 1 </value></a><temperature/><value/></temperature>
        <city>a<city>b</city><!-- c -->&amp;<![CDATA[<d>]]>&#233;</city><CITY>e</CITY><n:city>f</n:city>
        <value>10</value></z>"""
    assert fields([text]) == [
        {
            "cities": ["ab&<d>é", "b"],
            "times": [],
            "numbers": [" 1 ", ""],
            "units": ["celsius", ""],
        }
    ]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "not xml",
        "<r><city>a</City></r>",
        "<r></r>junk",
        "<r/><r/>",
        "<r>]]></r>",
        "<r>\x01</r>",
        "<r>&unknown;</r>",
        '<r a="1" a="2"/>',
        "<r a='x='1'y'/>",
        "<a1></a2>",
        ' <?xml version="1.0"?><r/>',
        '<?xml version="2.0"?><r/>',
        "<!DOCTYPE r><r/>",
        '<!DOCTYPE r [<!ENTITY e "oslo">]><r><city>&e;</city></r>',
        '<!DOCTYPE r [<!ENTITY e SYSTEM "file:///made/up">]><r><city>&e;</city></r>',
    ],
)
def test_malformed_xml_returns_null_without_affecting_other_rows(text):
    assert fields([text]) == paths([text]) == [None]
    assert fields([payload(), text, payload()]) == [
        bf.fields(payload()),
        None,
        bf.fields(payload()),
    ]


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be"])
def test_utf_16_body_is_rejected_as_malformed(spark, encoding):
    body = payload().encode(encoding)
    assert fields([body.decode()]) == paths([body.decode()]) == [None]
    assert parse_messages(messages(spark, [body])).select(
        "reject_reason", "city"
    ).collect() == [("malformed", None)]


def test_doctype_inside_comment_is_ignored():
    assert fields(["<r><!-- <!DOCTYPE r> --><city>a</city></r>"])[0]["cities"] == ["a"]


def test_large_payload_is_parsed_without_truncation():
    text = f"<r>{'<log>ok</log>' * 30_000}<city>last</city></r>"
    assert [row and row["cities"] for row in fields([text, text[:-1]])] == [
        ["last"],
        None,
    ]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_sliced_and_empty_arrays(kind):
    payloads = pa.array([payload(city) for city in "abc"], kind)
    assert [
        row["cities"] for row in markup.xml_fields.func(payloads[1:]).to_pylist()
    ] == [["b"], ["c"]]
    assert (
        len(markup.xml_fields.func(payloads[:0]))
        == len(markup.xml_paths.func(payloads[:0]))
        == 0
    )


@pytest.mark.parametrize("function", [markup.xml_fields, markup.xml_paths])
def test_results_can_be_cast_to_large_arrow_types(function):
    result = function.func(pa.array([payload(), "junk"], pa.large_string()))
    assert (
        result.cast(
            to_arrow_type(function.returnType, prefers_large_types=True)
        ).to_pylist()
        == result.to_pylist()
    )


def test_shared_xml_structure_is_parsed_once(monkeypatch):
    parser_calls = []
    create_parser = markup.expat.ParserCreate
    monkeypatch.setattr(
        markup.expat, "ParserCreate", lambda: parser_calls.append(1) or create_parser()
    )
    results = fields([payload(f"city {n}", seq=n) for n in range(500)])
    assert [row["cities"] for row in results] == [[f"city {n}"] for n in range(500)]
    assert len(parser_calls) == 1


_NAMES = st.sampled_from(
    [
        "city",
        "measured_at_ts",
        "temperature",
        "temperature",
        "value",
        "value",
        "a1",
        "é",
    ]
)
_TEXTS = st.sampled_from(
    [
        "",
        "",
        "1",
        "+2",
        "å b",
        " ",
        "\r\n",
        "a\rb",
        '="1"',
        "]]",
        "&lt;",
        "<!--c-->",
        ">",
    ]
)
_ATTRIBUTES = st.sampled_from(
    [
        "",
        "",
        ' unit="celsius"',
        " unit='c1'",
        ' unit="x0"',
        ' unit="a\tb"',
        " n='7' unit=''",
        ' n="8"',
        ' n=">"',
    ]
)


def _element_strategy(content):
    return st.builds(
        "<{0}{1}>{2}</{0}>".format,
        _NAMES,
        _ATTRIBUTES,
        st.lists(content, max_size=3).map("".join),
    )


_DOCUMENTS = st.builds(
    "{}{}{}".format,
    st.sampled_from(
        [
            "",
            "",
            '<?xml version="1.0" encoding="UTF-8"?>\r\n',
            '<?xml version="1.0"?>',
            " ",
        ]
    ),
    _element_strategy(
        st.recursive(
            _TEXTS | st.builds("<{}{}/>".format, _NAMES, _ATTRIBUTES),
            _element_strategy,
            max_leaves=8,
        )
    ),
    st.sampled_from(["", "\n"]),
)


@st.composite
def _corrupted_documents(draw):
    text = draw(_DOCUMENTS)
    index = draw(st.integers(0, len(text)))
    return (
        text[:index]
        + draw(st.sampled_from(["", *"<>/\"'=&1 \x00\uffff"]))
        + text[index + draw(st.integers(0, 1)) :]
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(_DOCUMENTS | _corrupted_documents(), min_size=1, max_size=8))
def test_batch_extraction_matches_reference_tree_parser(texts):
    texts += texts[:2]
    assert fields(texts) == [bf.fields(text) for text in texts]
    trees = map(bf.elements, texts)
    assert paths(texts) == [
        tree and Counter("/" + "/".join(path) for path, _ in tree) for tree in trees
    ]

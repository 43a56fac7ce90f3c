"""Extract the fields of a reading from an XML payload.

This is the only parsing step that runs outside the JVM. Spark's built-in XML functions are
unsuitable: ``from_xml`` needs fixed paths, matches names case-insensitively and accepts text after
the root element, and ``xpath`` fails the job on the first malformed payload.

Stations reuse a few layouts (tag sequences) with different text content. Each layout is therefore
parsed once per Arrow batch, and the text nodes are extracted with vectorised operations. Payloads
too complex for this fast path fall back to row-by-row parsing, which gives the same result.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_FIELDS = ("cities", "times", "numbers")
_FIELDS = (*_TEXT_FIELDS, "units")
_ELEMENT_TO_FIELD = {"city": "cities", "measured_at_ts": "times", "value": "numbers"}
_ARROW_FIELDS_TYPE = pa.struct([(name, pa.list_(pa.string())) for name in _FIELDS])
_ARROW_PATHS_TYPE = pa.list_(
    pa.struct([("path", pa.string()), ("occurrences", pa.int64())])
)

# A simple payload contains only tags and literal text: no comments, CDATA, DOCTYPE, processing
# instructions, references or forbidden characters. Its text nodes cannot affect well-formedness.
_DECLARATION_PATTERN = (
    r'<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")?\?>[ \t\r\n]*'
)
_TAG_PATTERN = r"""<[^<>!?"'](?:[^<>"']|"[^<>"'=]*"|'[^<>"'=]*')*>"""
_TEXT_PATTERN = r"[^<>&\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]*"
_SIMPLE_XML_PATTERN = rf"\A(?:{_DECLARATION_PATTERN})?{_TAG_PATTERN}(?:{_TEXT_PATTERN}{_TAG_PATTERN})*[ \t\r\n]*\z"

# Mask attribute values containing a digit, such as serial numbers, which would make every layout unique.
_SERIAL_ATTRIBUTE_PATTERN = r"""="[\w:-]*\d[\w:-]*"|='[\w:-]*\d[\w:-]*'"""
_SERIAL_MASK = "x0"


def _reject_doctype(*_) -> None:
    raise expat.ExpatError("document type declarations are not accepted")


def _validate_xml_version(version: str, *_) -> None:
    if not re.fullmatch(r"1\.[0-9]+", version):
        raise expat.ExpatError("not an XML 1.0 document")


def _parse_xml(
    text: str | None,
    on_start: Callable,
    on_end: Callable,
    on_text: Callable | None = None,
) -> bool:
    """Parse a document with the given element and text handlers and return whether it is well formed.

    Parsing stops at the first token of a DOCTYPE, so no entity is declared, expanded or fetched.
    """
    # XML forbids NUL, and the parser would misdetect NUL-filled input as UTF-16.
    if not text or "\0" in text:
        return False
    parser = expat.ParserCreate()
    parser.StartDoctypeDeclHandler = _reject_doctype
    parser.XmlDeclHandler = _validate_xml_version
    parser.StartElementHandler = on_start
    parser.EndElementHandler = on_end
    parser.CharacterDataHandler = on_text
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return False
    return True


def _parse_fields(text: str | None) -> dict[str, list[str]] | None:
    fields = {name: [] for name in _FIELDS}
    chunks = []
    element_stack = [(False, None, 0, 0)]

    def on_start(name, attributes):
        in_temperature = element_stack[-1][0] or name == "temperature"
        field = (
            _ELEMENT_TO_FIELD.get(name) if in_temperature or name != "value" else None
        )
        element_stack.append(
            (in_temperature, field, len(fields.get(field, ())), len(chunks))
        )
        if field:
            fields[field].append("")
        if field == "numbers":
            fields["units"].append(attributes.get("unit", ""))

    def on_end(_):
        _, field, position, first_chunk = element_stack.pop()
        if field:
            fields[field][position] = "".join(chunks[first_chunk:])

    return fields if _parse_xml(text, on_start, on_end, chunks.append) else None


def _split_markup(payloads: pa.Array) -> tuple[pa.DictionaryArray, pa.ListArray]:
    """Split simple payloads into dictionary-encoded layouts and lists of the text following each tag."""
    payloads = payloads.cast(pa.large_string())
    _, offsets_buffer, data_buffer = payloads.buffers()
    payload_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
    )
    payload_bytes = np.frombuffer(data_buffer, np.uint8, payload_offsets[-1])
    tag_starts = np.flatnonzero(payload_bytes == ord("<"))
    text_starts = np.flatnonzero(payload_bytes == ord(">")) + 1
    token_offsets = np.append(
        np.column_stack([tag_starts, text_starts]), payload_offsets[-1]
    )
    tokens = pa.LargeStringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), data_buffer
    )

    list_offsets = np.searchsorted(tag_starts, payload_offsets)
    tags, texts = (
        pa.ListArray.from_arrays(
            list_offsets, tokens.take(token_indices).cast(pa.string())
        )
        for token_indices in np.arange(len(tokens)).reshape(-1, 2).T
    )
    layouts = pc.replace_substring_regex(
        pc.binary_join(tags, ""), _SERIAL_ATTRIBUTE_PATTERN, f'="{_SERIAL_MASK}"'
    )
    return layouts.dictionary_encode(), texts


def _build_layout_template(layout: str) -> str:
    """Build a document from the layout's tags with a ``+<index>`` placeholder for each text node."""
    *tags, last_tag = re.findall("<[^>]*>", layout)
    return (
        "".join(
            tag if tag.startswith("<?") else f"{tag}+{n}" for n, tag in enumerate(tags)
        )
        + last_tag
    )


def _find_field_positions(layout: str) -> dict[str, list[str]] | None:
    """Return the text node indices of each field in a layout, along with the literal units.

    Return None if the layout's payloads must be parsed row by row: it is malformed, a field
    spans several text nodes, or a unit was masked.
    """
    fields = _parse_fields(_build_layout_template(layout))
    if fields is None or _SERIAL_MASK in fields["units"]:
        return None
    if any(text.count("+") != 1 for name in _TEXT_FIELDS for text in fields[name]):
        return None
    return fields | {name: [text[1:] for text in fields[name]] for name in _TEXT_FIELDS}


def _parse_fields_by_layout(
    layouts: pa.DictionaryArray, texts: pa.ListArray
) -> pa.StructArray:
    """Extract fields from simple payloads, returning null for those that need row-by-row parsing."""
    layout_positions = [
        _find_field_positions(layout) for layout in layouts.dictionary.to_pylist()
    ]
    positions = pa.array(layout_positions, _ARROW_FIELDS_TYPE).take(layouts.indices)

    def extract_values(field_positions: pa.ListArray) -> pa.ListArray:
        row_offsets = texts.offsets.take(field_positions.value_parent_indices())
        values = texts.values.take(
            pc.add(row_offsets, field_positions.values.cast(pa.int32()))
        )
        for line_ending in ("\r\n", "\r"):
            values = pc.replace_substring(values, line_ending, "\n")
        return pa.ListArray.from_arrays(field_positions.offsets, values)

    columns = [extract_values(positions.field(name)) for name in _TEXT_FIELDS] + [
        positions.field("units")
    ]
    return pa.StructArray.from_arrays(columns, names=_FIELDS, mask=positions.is_null())


def _parse_batch(
    payloads: pa.Array,
    parse_by_layout: Callable,
    parse_row: Callable,
    dtype: pa.DataType,
) -> pa.Array:
    """Parse simple payloads by layout, falling back to row-by-row parsing for any left unresolved."""
    simple_rows = np.flatnonzero(
        pc.match_substring_regex(payloads, _SIMPLE_XML_PATTERN).fill_null(False)
    )
    layout_results = (
        parse_by_layout(*_split_markup(payloads.take(simple_rows)))
        if len(simple_rows)
        else pa.array([], dtype)
    )
    result_indices = np.full(len(payloads), -1)
    result_indices[simple_rows] = np.where(
        layout_results.is_valid(), np.arange(len(simple_rows)), -1
    )

    fallback_rows = np.flatnonzero(result_indices < 0)
    fallback_results = pa.array(
        [parse_row(text) for text in payloads.take(fallback_rows).to_pylist()], dtype
    )
    result_indices[fallback_rows] = len(simple_rows) + np.arange(len(fallback_rows))
    return pa.concat_arrays([layout_results, fallback_results]).take(result_indices)


@F.arrow_udf(from_arrow_type(_ARROW_FIELDS_TYPE))
def xml_fields(payloads: pa.Array) -> pa.Array:
    """Extract each payload's ``cities``, ``times``, ``numbers`` and the numbers' ``units`` as strings.

    Elements match by exact name at any depth; a ``value`` matches only inside a
    ``temperature``. The result is null unless the payload is well-formed XML without a DOCTYPE.
    """
    return _parse_batch(
        payloads, _parse_fields_by_layout, _parse_fields, _ARROW_FIELDS_TYPE
    )


def _count_paths(text: str | None) -> list[tuple[str, int]] | None:
    path_counts = Counter()
    path_stack = [""]

    def on_start(name, _):
        path_stack.append(f"{path_stack[-1]}/{name}")
        path_counts[path_stack[-1]] += 1

    return (
        list(path_counts.items())
        if _parse_xml(text, on_start, lambda _: path_stack.pop())
        else None
    )


def _count_paths_by_layout(
    layouts: pa.DictionaryArray, _: pa.ListArray
) -> pa.ListArray:
    layout_path_counts = [
        _count_paths(_build_layout_template(layout))
        for layout in layouts.dictionary.to_pylist()
    ]
    return pa.array(layout_path_counts, _ARROW_PATHS_TYPE).take(layouts.indices)


@F.arrow_udf(from_arrow_type(_ARROW_PATHS_TYPE))
def xml_paths(payloads: pa.Array) -> pa.Array:
    """Return each element ``path`` in a payload with its ``occurrences``, or null for malformed XML."""
    return _parse_batch(
        payloads, _count_paths_by_layout, _count_paths, _ARROW_PATHS_TYPE
    )

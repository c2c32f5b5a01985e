"""SQL expressions for the Protocol Buffers wire format. Fields are encoded as hex strings and decoded from binary."""

from __future__ import annotations

# Protobuf wire types.
VARINT, FIXED64, BYTES, FIXED32 = 0, 1, 2, 5

_FIELDS_SCHEMA = "array<struct<tag: bigint, number: bigint, data: binary>>"
_VARINT_PATTERN = "(?:[89A-F].){0,9}[0-7]."


def tag(field_number: int, wire_type: int) -> int:
    """Return the tag that precedes a field's value."""
    return field_number << 3 | wire_type


def write(field_number: int, wire_type: int, value: str) -> str:
    """Encode a bigint field, or a binary one for `BYTES`. The field number must be below 16. Null values stay null."""
    if wire_type == BYTES:
        body = f"{_encode_varint('bigint(length(held))')} || hex(held)"
    elif wire_type == VARINT:
        body = _encode_varint("held")
    else:
        body = _encode_little_endian("held", 8 if wire_type == FIXED64 else 4)
    return _bind_variable(
        "held",
        value,
        f"IF(held IS NULL, NULL, '{tag(field_number, wire_type):02X}' || {body})",
    )


def read(message: str, levels: int = 1) -> str:
    """Decode a message's fields in order, or return null if it is malformed.

    Each field has a `tag`, with its value in `data` for `BYTES` and in `number` for other wire types. Spark copies
    the `aggregate` accumulator at every step, so long messages are decoded with several `levels` of short nested folds.
    """
    header_hex = f"hex(substr({message}, state.next, 20))"
    varints = f"""named_struct('tag', regexp_extract({header_hex}, '^{_VARINT_PATTERN}', 0),
        'following', regexp_extract({header_hex}, '^{_VARINT_PATTERN}({_VARINT_PATTERN})'))"""
    header = f"""named_struct('tag', {_decode_varint("varints.tag")}, 'following', {_decode_varint("varints.following")},
        'start', state.next + length(varints.tag) DIV 2, 'width', length(varints.following) DIV 2)"""
    size = f"""CASE head.tag & 7 WHEN {FIXED64} THEN 8 WHEN {FIXED32} THEN 4 WHEN {VARINT} THEN nullif(head.width, 0)
        WHEN {BYTES} THEN IF(head.following BETWEEN 0 AND length({message}), head.width + head.following, NULL) END"""
    fixed_hex = _reverse_bytes(f"hex(substr({message}, head.start, size))")
    field = f"""named_struct('tag', head.tag,
        'number', IF(head.tag & 7 IN ({FIXED64}, {FIXED32}), bigint(conv({fixed_hex}, 16, -10)), head.following),
        'data', IF(head.tag & 7 = {BYTES}, substr({message}, head.start + head.width, head.following), NULL))"""
    is_valid = (
        f"head.tag >= {tag(1, VARINT)} AND head.start + size <= length({message}) + 1"
    )
    next_state = f"IF({is_valid}, named_struct('next', head.start + size, 'fields', array_append(state.fields, {field})), NULL)"
    step = _bind_variable(
        "varints",
        varints,
        _bind_variable("head", header, _bind_variable("size", size, next_state)),
    )
    # Every field is at least two bytes long, which bounds the iteration count. Iterations past the end are no-ops.
    iterations = f"sequence(0, int(pow(length({message}) DIV 2, {1 / levels}D)))"

    def build_fold(start: str, step_expr: str) -> str:
        return f"""aggregate({iterations}, named_struct('next', {start}, 'fields', CAST(array() AS {_FIELDS_SCHEMA})),
            (state, turn) -> IF(state.next <= length({message}), {step_expr}, state))"""

    for _ in range(levels - 1):
        merged_state = (
            "named_struct('next', run.next, 'fields', concat(state.fields, run.fields))"
        )
        step = _bind_variable("run", build_fold("state.next", step), merged_state)
    return f"{build_fold('1L', step)}.fields"


def field_values(fields: str, field_number: int, wire_type: int) -> str:
    """Return all values of a field from the output of `read`."""
    value_field = "data" if wire_type == BYTES else "number"
    return f"filter({fields}, field -> field.tag = {tag(field_number, wire_type)}).{value_field}"


def last_field_value(fields: str, field_number: int, wire_type: int) -> str:
    """Return a field's last value, which overrides any earlier ones, or null if the field is absent."""
    return f"try_element_at({field_values(fields, field_number, wire_type)}, -1)"


def _encode_varint(number: str) -> str:
    """Encode a varint: seven bits per byte, least significant first, with a continuation bit on all but the last."""
    last_index = f"int((length(bin({number})) - 1) DIV 7)"
    byte = f"(shiftrightunsigned({number}, 7 * place) & 127) + IF(place < {last_index}, 128, 0)"
    fallback = f"array_join(transform(sequence(0, {last_index}), place -> lpad(hex({byte}), 2, '0')), '')"
    # Skip the loop for common widths: one or two bytes for lengths and type codes, six for epoch milliseconds.
    fast_paths = [f"WHEN {number} BETWEEN 0 AND 127 THEN lpad(hex({number}), 2, '0')"]
    for width in (2, 6):
        continuation_mask = int("80" * (width - 1) + "00", 16)
        encoded = f"hex({_pack_bit_groups(number, width, 7)} | {continuation_mask}L)"
        fast_paths.append(
            f"WHEN {number} BETWEEN {1 << 7 * (width - 1)}L AND {(1 << 7 * width) - 1}L THEN {encoded}"
        )
    return f"CASE {' '.join(fast_paths)} ELSE {fallback} END"


def _encode_little_endian(number: str, width: int) -> str:
    return f"lpad(hex({_pack_bit_groups(number, width, 8)}), {2 * width}, '0')"


def _pack_bit_groups(number: str, width: int, bits: int) -> str:
    """Pack a number into a `width`-byte bigint, `bits` bits per byte, least significant group in the highest byte."""
    groups = (
        f"shiftright({number}, {bits * index}) & {(1 << bits) - 1}L"
        for index in range(width)
    )
    return " | ".join(
        f"shiftleft({group}, {8 * (width - 1 - index)})"
        for index, group in enumerate(groups)
    )


def _decode_varint(varint: str) -> str:
    merge_lambda = (
        "(total, byte) -> shiftleft(total, 7) | (bigint(conv(byte, 16, 10)) & 127)"
    )
    return f"IF({varint} = '', NULL, aggregate(reverse(regexp_extract_all({varint}, '..', 0)), 0L, {merge_lambda}))"


def _reverse_bytes(hex_digits: str) -> str:
    return f"array_join(reverse(regexp_extract_all({hex_digits}, '..', 0)), '')"


def _bind_variable(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"

"""Encode and decode binary Sparkplug B payloads using built-in Spark functions, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.config import Driver
from millrace.frames import extend, project
from millrace.functions import protobuf
from millrace.functions.literals import is_in, switch, translate
from millrace.functions.protobuf import BYTES, FIXED32, FIXED64, VARINT
from millrace.functions.records import SPARKPLUG_TYPES, named_struct
from millrace.functions.times import from_iso, from_millis, to_iso
from millrace.functions.values import parse_number

# Sparkplug datatype code for each value type. All other types are encoded as String.
DATATYPES = {
    "Byte": 1,
    "Short": 2,
    "Integer": 3,
    "Long": 4,
    "Float": 9,
    "Double": 10,
    "Boolean": 11,
    "String": 12,
    "Date": 13,
    "UUID": 15,
}

# Value types for codes that are only decoded: the unsigned integers (which are widened), Text and Bytes.
_DECODE_ONLY_DATATYPES = {
    5: "Short",
    6: "Integer",
    7: "Long",
    8: "Long",
    14: "String",
    17: "Bytes",
}
_UINT64 = 8

# Protobuf (field number, wire type) pairs for the payload fields, followed by the metric fields.
_SENT = (1, VARINT)
_METRICS = (2, BYTES)
_SEQUENCE = (3, VARINT)
_UUID = (4, BYTES)
_NAME = (1, BYTES)
_TIME = (3, VARINT)
_DATATYPE = (4, VARINT)
_IS_NULL = (7, VARINT)
_INT = (10, VARINT)
_LONG = (11, VARINT)
_FLOAT = (12, FIXED32)
_DOUBLE = (13, FIXED64)
_BOOLEAN = (14, VARINT)
_STRING = (15, BYTES)
_RAW = (16, BYTES)

_INT_BITS = {"Byte": 8, "Short": 16, "Integer": 32}


def encode_payloads(messages: DataFrame) -> DataFrame:
    """Replace each message's unpacked `metrics` with a binary `payload`, dropping unnamed metrics.

    Values that are null or do not fit their type are encoded as null.
    """
    named_metrics = "filter(coalesce(metrics, array()), m -> m.metric_name IS NOT NULL)"
    return extend(
        messages, payload=f"unhex({_encode_metrics_sql(named_metrics)})"
    ).drop("metrics")


def wire_payload_sql(message: str) -> str:
    """Return SQL that serializes a `sparkplug_message` for a broker: timestamp, metrics, sequence number and UUID."""
    value_types = {
        metric_type: name
        for name, metric_type in SPARKPLUG_TYPES.items()
        if name in DATATYPES
    }
    metric = named_struct(
        metric_name="m.metric_name",
        value_type=translate("m.metric_type", value_types),
        value_text="m.metric_value",
        time_ms="m.metric_ms",
    )
    fields = (
        protobuf.write(*_SENT, f"{message}.time_ms"),
        _encode_metrics_sql(f"transform({message}.metrics, m -> {metric})"),
        protobuf.write(*_SEQUENCE, f"bigint({message}.message_seq)"),
        protobuf.write(*_UUID, f"binary({message}.uuid)"),
    )
    return f"unhex(concat({', '.join(fields)}))"


def unpack_metrics(messages: DataFrame, drivers: Sequence[Driver]) -> DataFrame:
    """Populate `metrics` for messages from Sparkplug systems that have only a binary payload. Supports streaming.

    Adds a `malformed` column with the reason a payload could not be decoded.
    """
    is_sparkplug = is_in(
        "system_name",
        [driver.system_name for driver in drivers if driver.encoding == "SparkplugB"],
    )
    is_packed = f"{is_sparkplug} AND metrics IS NULL AND payload IS NOT NULL"
    # This check is answered from file statistics, so it is cheaper than planning the decoder.
    if not messages.isStreaming and messages.where(is_packed).isEmpty():
        return extend(messages, malformed="string(NULL)")
    decoded_df = decode_payloads(
        project(
            messages, message="struct(*)", payload=f"IF({is_packed}, payload, NULL)"
        )
    )
    normalized_metrics = f"transform(metrics, m -> {normalize_metric_sql('m')})"
    metrics = f"IF(payload IS NULL OR problem IS NOT NULL, message.metrics, {normalized_metrics})"
    passthrough_cols = (
        f"message.{name}" for name in messages.columns if name != "metrics"
    )
    return project(decoded_df, *passthrough_cols, metrics=metrics, malformed="problem")


def normalize_metric_sql(metric: str) -> str:
    """Return SQL converting a `decode_payloads` metric to a value type and text, inferring a missing datatype."""
    datatype = f"{metric}.datatype"
    long_value = f"{metric}.value_long"
    double_value = f"{metric}.value_double"
    type_names = {str(code): name for name, code in DATATYPES.items()}
    type_names |= {str(code): name for code, name in _DECODE_ONLY_DATATYPES.items()}
    inferred_type = f"CASE WHEN {long_value} IS NOT NULL THEN 'Long' WHEN {double_value} IS NOT NULL THEN 'Double' ELSE 'String' END"
    text = f"""CASE WHEN {long_value} IS NULL THEN coalesce(string({double_value}), {metric}.value_text)
        WHEN {datatype} = {DATATYPES["Boolean"]} THEN string({long_value} != 0)
        WHEN {datatype} = {DATATYPES["Date"]} THEN {to_iso(from_millis(long_value))}
        WHEN {datatype} = {_UINT64} THEN conv(hex({long_value}), 16, 10)
        ELSE string({long_value}) END"""
    return named_struct(
        metric_name=f"{metric}.metric_name",
        value_type=f"coalesce({translate(f'string({datatype})', type_names)}, {inferred_type})",
        value_text=text,
        time_ms=f"{metric}.time_ms",
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode each binary `payload` into typed `metrics`, or set `problem` if it is malformed.

    Fields may appear in any order, and unknown fields are skipped. A null payload is treated as empty. Each metric has
    its raw bytes in `wire_hex`, a name, timestamp and datatype, and at most one of value_long, value_double and
    value_text. `header` holds the payload-level timestamp, sequence number and UUID.
    """
    fields_df = extend(
        extend(messages, _bytes="coalesce(payload, X'')"),
        _fields=protobuf.read("_bytes", levels=4),
    )
    raw_metric = named_struct(wire="wire", fields=protobuf.read("wire"))
    metrics_df = extend(
        fields_df,
        _metrics=f"transform({protobuf.field_values('_fields', *_METRICS)}, wire -> {raw_metric})",
    )
    error_expr = """CASE WHEN _fields IS NULL THEN 'malformed payload'
        WHEN exists(_metrics, m -> m.fields IS NULL) THEN 'malformed metric' END"""
    passthrough_cols = [name for name in messages.columns if name != "metrics"]
    metrics = (
        f"IF(problem IS NULL, transform(_metrics, m -> {_typed_metric_sql()}), array())"
    )
    header = named_struct(
        time_ms=protobuf.last_field_value("_fields", *_SENT),
        message_seq=f"try_cast({protobuf.last_field_value('_fields', *_SEQUENCE)} AS INT)",
        uuid=f"make_valid_utf8(string({protobuf.last_field_value('_fields', *_UUID)}))",
    )
    return project(
        extend(metrics_df, problem=error_expr),
        *passthrough_cols,
        "problem",
        header=header,
        metrics=metrics,
    )


def _encode_metrics_sql(metrics: str) -> str:
    metric = protobuf.write(*_METRICS, f"unhex({_metric_fields_sql()})")
    return f"array_join(transform({metrics}, m -> {metric}), '')"


def _metric_fields_sql() -> str:
    long_value = r"try_cast(IF(m.value_text RLIKE r'\A[+-]?\d+\z', m.value_text, NULL) AS BIGINT)"
    number = parse_number("m.value_text")
    encoded_by_type = {
        name: protobuf.write(
            *_INT,
            f"IF(shiftright({long_value}, {bits - 1}) IN (0, -1), {long_value} & {2**32 - 1}, NULL)",
        )
        for name, bits in _INT_BITS.items()
    } | {
        "Long": protobuf.write(*_LONG, long_value),
        "Date": protobuf.write(*_LONG, f"unix_millis({from_iso('m.value_text')})"),
        "Float": protobuf.write(
            *_FLOAT,
            f"bigint({_java_method_sql('Float', 'floatToIntBits', f'float({number})')})",
        ),
        "Double": protobuf.write(
            *_DOUBLE,
            f"bigint({_java_method_sql('Double', 'doubleToLongBits', number)})",
        ),
        "Boolean": protobuf.write(
            *_BOOLEAN, switch("m.value_text", {"true": "1L", "false": "0L"})
        ),
    }
    encoded_value = switch(
        "m.value_type",
        encoded_by_type,
        protobuf.write(*_STRING, "binary(m.value_text)"),
    )
    fields = (
        protobuf.write(*_NAME, "binary(m.metric_name)"),
        protobuf.write(*_TIME, "m.time_ms"),
        protobuf.write(
            *_DATATYPE,
            f"bigint({switch('m.value_type', DATATYPES, str(DATATYPES['String']))})",
        ),
        f"coalesce({encoded_value}, {protobuf.write(*_IS_NULL, '1L')})",
    )
    return f"concat_ws('', {', '.join(fields)})"


def _typed_metric_sql() -> str:
    def get_field(tag: tuple[int, int]) -> str:
        return protobuf.last_field_value("m.fields", *tag)

    def apply_null_flag(value: str) -> str:
        return f"IF({get_field(_IS_NULL)} != 0, NULL, {value})"

    # Sign-extend signed types and zero-extend unsigned types.
    shift_by_type = {
        str(DATATYPES[name]): 64 - bits for name, bits in _INT_BITS.items()
    }
    shift = switch(f"string({get_field(_DATATYPE)})", shift_by_type, "0")
    int_value = f"shiftright(shiftleft({get_field(_INT)}, {shift}), {shift})"
    float_value = _java_method_sql(
        "Float",
        "intBitsToFloat",
        f"int(shiftright(shiftleft({get_field(_FLOAT)}, 32), 32))",
    )
    double_value = _java_method_sql("Double", "longBitsToDouble", get_field(_DOUBLE))
    return named_struct(
        wire_hex="hex(m.wire)",
        metric_name=f"make_valid_utf8(string({get_field(_NAME)}))",
        time_ms=get_field(_TIME),
        datatype=f"try_cast({get_field(_DATATYPE)} AS INT)",
        value_long=apply_null_flag(
            f"coalesce({int_value}, {get_field(_LONG)}, bigint({get_field(_BOOLEAN)} != 0))"
        ),
        value_double=apply_null_flag(
            f"coalesce(double(float({float_value})), double({double_value}))"
        ),
        value_text=apply_null_flag(
            f"make_valid_utf8(string(coalesce({get_field(_STRING)}, {get_field(_RAW)})))"
        ),
    )


def _java_method_sql(class_name: str, method: str, argument: str) -> str:
    """Return SQL calling a Java number class method, with a string result. Spark has no built-in bit cast."""
    return f"IF({argument} IS NULL, NULL, reflect('java.lang.{class_name}', '{method}', {argument}))"

"""Edge-case test tables for a small plant. All rows, including the corrupt payloads, are synthetic."""

import json
import math
import random
from pathlib import Path

from tests.support import SECOND, START, write_tables

YEAR_1601 = -11_644_473_600 * SECOND

NUMBER_TEXTS = [
    "0",
    "7",
    "-0",
    "12.5",
    "-.5",
    "5.",
    "1e3",
    "72F",
    " 41 ",
    "\t+3d\n",
    "40000",
    "NaN",
    "-NaN",
    "-Infinity",
]
OTHER_TEXTS = [
    "",
    "nan",
    "inf",
    "true",
    "FALSE",
    "12,5",
    "0x1F",
    "1_0",
    "٣",
    "7 ",
    "run",
    "ok 🔧",
    'a"b\\c\nd',
]
JSON_TEXTS = [
    '{"b":1,\n"a":[2]}',
    "[1, 2]",
    '{"a":1} x',
    "{'a':1}",
    "null",
    '"5"',
    "01",
]
TIME_TEXTS = [
    "2025-03-31T23:10:00Z",
    "2025-04-01T01:30:00.1234567+02:00",
    "2025-02-30T00:00:00Z",
    "2025-03-31 23:00:00",
]
INTEGER_TEXTS = [
    "-1",
    "+007",
    "32768",
    "-32768",
    "2147483648",
    "-9223372036854775808",
    "18446744073709551615",
]
TEXTS = [
    None,
    *NUMBER_TEXTS * 2,
    *OTHER_TEXTS,
    *JSON_TEXTS,
    *TIME_TEXTS,
    *INTEGER_TEXTS,
]
VALUE_TYPES = [
    None,
    *"Boolean Byte Short Integer Long Float Double String Date UUID Object Array Bytes Odd".split(),
]
OPC_TYPES = [
    None,
    *"Boolean SByte Byte Int16 UInt16 Int32 UInt32 Int64 UInt64 Integer UInteger Float Double".split(),
]
OPC_TYPES += ["String", "DateTime", "Guid", "Array", "LocalizedText"]

NAMES = ["a", "b", "a_b", "a-b", "a/b", "1st", "__x", "", "+", "Kühler 🔧", "Temp"]
NODE_IDS = [f"ns=2;s={number}" for number in range(36)]
PATHS = [
    [],
    ["a"],
    ["a", "b"],
    ["a", "b", "c"],
    ["a/b", "c"],
    ["a", None, "b"],
    ["a", "", "b"],
    ["a.b", "x y"],
    ["a_b", "x-y"],
]
TOPICS = [
    "a",
    "a/",
    "a/b",
    "a//b",
    "a/b/c",
    "A/b",
    "a.b/c",
    "axb/c",
    "a\\/b/c",
    "(a)/b",
    "a/b\n",
    "a/it's/${x}",
    "🔧/b",
]
MQTT_PATHS = [
    "#",
    "a/#",
    "a/+",
    "+/b",
    "+/+/c",
    "a.b/c",
    "(a)/#",
    "#/c",
    "a+/c",
    "#/b/#",
    "a\\/b/+",
    "+b/#",
    "a/it's/${x}",
    "",
]
OPC_PATHS = [
    "Objects/#",
    "Objects/+",
    "Objects/a/#",
    "Objects/+/b",
    "Root/Objects/+/+",
    "Objects/a\\/b/+",
    "Objects/",
]
OPC_PATHS += ["Objects/#/a", "ns=2;s=3/#", "ns=2;s=8/+", "nowhere/#", "Types/#"]

MQTT_SYSTEMS = {
    "plain": {"payload_format": "Csv"},
    "hub": {},
    "vendor": {
        "custom_json": {
            "value_path": "a.b[1].c",
            "time_ms_path": "t.ms",
            "time_iso_path": "t.iso",
        }
    },
    "vendor2": {"payload_format": "JSON", "custom_json": {"time_iso_path": "at"}},
    "spb": {"payload_format": "sparkplugb"},
    "relay": {"payload_format": "raw", "custom_json": {"value_path": "unused"}},
    "off": {"enabled": False},
}
OPC_SYSTEMS = {
    "ua": {
        "change_trigger": "StatusValue",
        "sampling_ms": 900_000,
        "publishing_ms": 3_600_000,
        "buffer_size": 3,
    },
    "ua2": {
        "publishing_ms": 1_800_000,
        "buffer_size": 2,
        "discard_oldest": True,
        "field_name": "DisplayName",
    },
    "ua3": {
        "change_trigger": "Status",
        "sampling_ms": -5,
        "buffer_size": 0,
        "keep_seconds": 0,
    },
    "off": {"enabled": False, "keep_seconds": 86_400},
}
PLC_SYSTEMS = {
    "plc": {},
    "plc2": {"changes_only": False},
    "off": {"enabled": False},
    "ua": {"keep_seconds": 500_000},
}
PLC_ADDRESSES = ["reg:1:UINT", "reg:2:uint", "7/coil"]

POINT_TOPICS = [
    ("Mqtt", "hub", "Path", "a/#", ""),
    ("Mqtt", "hub", "Path", "+/+", ""),
    ("Mqtt", "plain", "Path", "a/it's/${x}", ""),
    ("Opc", "ua", "Path", "Objects/#", NODE_IDS[1]),
    ("Opc", "ua", "Node", "", NODE_IDS[1]),
    ("Opc", "ua2", "Node", "", NODE_IDS[2]),
    ("Plc", "plc", "Node", "", PLC_ADDRESSES[0]),
    ("Sys", "sys", "Path", "a/#", ""),
]
POINT_NAMES = [
    f"{system_type.lower()}/{system}/{topic_type.lower()}/{path or node}"
    for system_type, system, topic_type, path, node in POINT_TOPICS
]
DEVICE_NAMES = [
    *(f"mqtt/{system}/path/{path}" for system in MQTT_SYSTEMS for path in MQTT_PATHS),
    *(f"opc/{system}/path/{path}" for system in OPC_SYSTEMS for path in OPC_PATHS),
    *(
        f"plc/{system}/node/{address}"
        for system in PLC_SYSTEMS
        for address in PLC_ADDRESSES
    ),
]
EDGE_CASE_NAMES = [
    None,
    "",
    "$SYS/uptime",
    "$sys/x",
    "MQTT/hub/PATH:Value/a/#",
    "mqtt/hub/path:pretty/a/#",
    "opc/ua/node/2/1",
]
EDGE_CASE_NAMES += [
    "opc/ua/node/12/a/b",
    "opc/ua/node/7",
    "opc/ua/path/flat",
    "zopc/ua/node/x",
    "mqtt/hub/node/x",
    "plc/a-b/node/x",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    generator = _TestDataGenerator(seed)
    loggers = generator.loggers()
    return write_tables(
        folder,
        drivers=generator.drivers(),
        loggers=loggers,
        logging_rules=generator.rules(loggers),
        data_points=generator.with_repeats(generator.points()),
        stored_history=generator.history(),
        mqtt_messages=generator.with_repeats(generator.messages()),
        opc_readings=generator.with_repeats(generator.readings()),
        plc_polls=generator.polls(),
        opc_nodes=generator.nodes(),
        subscription_events=generator.events(),
        client_requests=generator.requests(),
        component_logs=generator.with_repeats(generator.logs()),
    )


class _TestDataGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def arrival(self, index: int, count: int) -> int:
        """Return a mostly increasing arrival time over two hours, at 10-second granularity to produce ties."""
        return (
            START
            + (index * 7200 // count // 10 * 10 + self.pick(0, 0, 0, 10, 30)) * SECOND
        )

    def device_time(self, arrival_us: int) -> int:
        jittered_us = arrival_us + self.pick(
            0, 0, 1, 999, 1000, -10 * SECOND, -60 * SECOND, -61 * SECOND, 61 * SECOND
        )
        return self.pick(
            *[jittered_us] * 12,
            START,
            START - 40 * 86_400 * SECOND,
            0,
            SECOND - 1,
            SECOND,
            YEAR_1601 + 1500,
        )

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = (
            records + self.choices(records, k=len(records) // 5) + [records[3]] * 30
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def drivers(self) -> list[dict]:
        systems_by_type = {"Mqtt": MQTT_SYSTEMS, "Opc": OPC_SYSTEMS, "Plc": PLC_SYSTEMS}
        return [
            {"system_name": name, "system_type": system_type, **settings}
            for system_type, systems in systems_by_type.items()
            for name, settings in systems.items()
        ]

    def loggers(self) -> list[dict]:
        logger_configs = {
            "sql": ("Jdbc", {"block_size": 1, "queue_size": 2}),
            "../sql *2": ("Jdbc", {"block_size": 0, "queue_size": -1}),
            "sql_off": ("Jdbc", {"enabled": False}),
            "flux": ("InfluxDB", {"destination": ""}),
            "flux2": ("InfluxDB", {"destination": "ua"}),
            "tree": ("IoTDB", {}),
            "wide": ("Cassandra", {}),
            "search": ("OpenSearch", {}),
            "olap": ("Imply", {}),
            "graph": ("Neo4j", {}),
            "server": ("OpcUaServer", {}),
            "tape": ("Punchcard", {}),
            "bus": ("Kafka", {}),
            "bus_raw": (
                "Kafka",
                {"message_format": "RAW", "destination": "", "key_name": "it's"},
            ),
            "bus_spb": ("Kafka", {"message_format": "SparkplugB"}),
            "bus_bulk": ("Kafka", {"bulk_messages": True, "block_size": 7}),
            "bus_broken": ("Kafka", {"message_format": "Raw", "bulk_messages": True}),
            "uns": ("Mqtt", {"message_format": "jsonsimple", "destination": "site"}),
            "uns_raw": ("Mqtt", {"message_format": "raw", "destination": ""}),
            "uns_bulk": (
                "Mqtt",
                {
                    "message_format": "SparkplugB",
                    "bulk_messages": True,
                    "block_size": 1,
                },
            ),
            "uns_odd": ("Mqtt", {"message_format": "Xml"}),
        }
        return [
            {"logger_id": name, "logger_kind": kind, **settings}
            for name, (kind, settings) in logger_configs.items()
        ]

    def rules(self, loggers: list[dict]) -> list[dict]:
        subscriptions = [
            (logger["logger_id"], topic)
            for logger in loggers
            for topic in self.sample(POINT_NAMES, 7) * 2
            + self.sample(DEVICE_NAMES, 60)
            + self.sample(EDGE_CASE_NAMES, 5)
        ]
        subscriptions.append(("nobody", POINT_NAMES[0]))
        self.shuffle(subscriptions)
        target_topics = (None, None, "", "fixed", "new/#", "new/+", "#")
        return [
            {
                "rule_id": index,
                "logger_id": logger_id,
                "topic": topic,
                "target_topic": self.choice(target_topics),
            }
            for index, (logger_id, topic) in enumerate(subscriptions)
        ]

    def points(self, count: int = 700) -> list[dict]:
        records = []
        for index in range(count):
            topic_index = self.pick(0, 0, 4, *range(len(POINT_TOPICS)))
            system_type, system, topic_type, path, node = POINT_TOPICS[topic_index]
            arrival_us = self.arrival(index, count)
            records.append(
                {
                    "seq": index * 3 - 20,
                    "recv_time": arrival_us,
                    "topic_name": POINT_NAMES[topic_index],
                    "system_type": system_type,
                    "system_name": system,
                    "topic_type": topic_type,
                    "topic_path": path,
                    "topic_node": node,
                    "data_format": self.pick(*["Json"] * 9, "Value"),
                    "browse_path": self.choice(PATHS),
                    "value_type": self.choice(VALUE_TYPES),
                    "value_text": self.choice(TEXTS),
                    "status_code": self.pick("Good", "Good", "", "good", "Bad"),
                    "source_time": self.device_time(arrival_us),
                    "server_time": self.pick(START, self.device_time(arrival_us)),
                }
            )
        return records

    def history(self) -> list[dict]:
        series = [
            ("ua", NODE_IDS[1], 400),
            ("ua", NODE_IDS[5], 70),
            ("hub", "a/b", 90),
            ("hub", "a/b ", 12),
        ]
        series += [
            ("ua3", "PartCOUNT", 60),
            ("off", "state", 80),
            ("ua2", NODE_IDS[2], 41),
            ("gone", "one", 1),
        ]
        records = []
        for system, nodeid, count in series:
            source_us = START + 60 * SECOND
            for _ in range(count):
                numeric_value = self.pick(
                    *[float(self.randint(-5, 40)) / 2] * 9,
                    None,
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                )
                records.append(
                    {
                        "sys": system,
                        "nodeid": nodeid,
                        "address": self.pick(nodeid, nodeid, nodeid, None, "", "a/b"),
                        "sourcetime": source_us,
                        "servertime": self.device_time(source_us),
                        "numericvalue": None if nodeid == "state" else numeric_value,
                        "stringvalue": self.pick(
                            *["run"] * 20,
                            *[None, "", "Run", "run ", "NaN"] * 3,
                            "待機🔧" * 12_000,
                        ),
                        "status": self.pick("Good", "Good", "", None, "Bad"),
                    }
                )
                source_us -= (
                    10 * SECOND
                    if source_us > START
                    else self.pick(
                        1, *[900 * SECOND] * 6, 3600 * SECOND, 190_000 * SECOND
                    )
                )
        return records

    def json_value(self) -> str:
        numbers = [
            "5",
            "-0",
            "5.0",
            "1e3",
            "2147483647",
            "2147483648",
            "-2147483649",
            "123456789012345678901234",
        ]
        nested = [
            '{"z": 1, "a": {"q": "x\\"y", "é": [null, true]}}',
            '[1, "ok 🔧", "\\\\uD83D"]',
            "[]",
            "{}",
        ]
        return self.pick(
            *numbers,
            *nested,
            "null",
            "true",
            "false",
            *map(json.dumps, self.sample(TEXTS, 8)),
            '"~x"',
        )

    def json_time(self) -> str:
        epoch_ms = START // 1000 + self.randint(0, 3) * 1000
        edge_cases = [
            "null",
            "true",
            "0",
            "-1.5",
            "1e30",
            "253402300800000",
            f'"{epoch_ms}"',
            "[]",
            *map(json.dumps, TIME_TEXTS),
        ]
        return self.pick(
            str(epoch_ms),
            str(epoch_ms),
            f"{epoch_ms}.9",
            json.dumps(TIME_TEXTS[0]),
            self.choice(edge_cases),
        )

    def json_object(self, include_probability: float = 0.9, **members: str) -> str:
        return (
            "{"
            + ", ".join(
                f'"{name}": {text}'
                for name, text in members.items()
                if self.random() < include_probability
            )
            + "}"
        )

    def default_object(self) -> str:
        time_fields = {
            name: self.json_time()
            for name in ("sourceTimeMs", "sourceTime", "serverTimeMs", "serverTime")
        }
        optional_json = self.json_object(
            0.2,
            statusCode=self.pick('"Good"', '"Bad"', "7", "null"),
            Value="1",
            **time_fields,
        )
        value_field = self.pick(
            f'"value": {self.json_value()}',
            f'"value": 1, "value": {self.json_value()}',
            '"x": 1',
        )
        return (
            "{"
            + value_field
            + (", " + optional_json[1:] if optional_json != "{}" else "}")
        )

    def peer_record(self) -> str:
        topic = self.json_object(
            topicName=self.pick('"opc/ua/node/x"', "5", "null"),
            topicType=self.pick(*['"Path"'] * 8, '"path"'),
            systemType=self.pick(*['"Opc"'] * 8, '"Dds"'),
            systemName='"ua"',
            dataFormat=self.pick(*['"Json"'] * 8, '"Pretty"', "null"),
            browsePath=self.pick(*map(json.dumps, PATHS), '"a/b"', "[1]"),
        )
        members = {
            self.pick("Topic", "topic"): topic,
            self.pick("Value", "value"): self.pick(*[self.default_object()] * 9, "5"),
        }
        return self.json_object(0.95, **members)

    def payload(self, system: str) -> bytes | None:
        def make_record() -> str:
            if system == "vendor":
                nested_json = self.json_object(
                    b=self.pick(
                        *[f'[0, {{"c": {self.json_value()}}}]'] * 5,
                        "[]",
                        '{"1": 2}',
                        '"[0,{}]"',
                    )
                )
                return self.json_object(
                    a=nested_json,
                    t=self.json_object(ms=self.json_time(), iso=self.json_time()),
                )
            if system == "vendor2":
                return self.json_object(
                    Value=self.json_value(), value="1", at=self.json_time()
                )
            return self.peer_record() if system == "relay" else self.default_object()

        record = make_record()
        malformed = [
            "",
            " ",
            record[:-1],
            record + "]",
            record + " 1",
            record + ',""]',
            "NaN",
            "[1,]",
            '"a\tb"',
            "1,2",
        ]
        json_array = f" [{make_record()}, 4, [{make_record()}], null, {make_record()}] "
        text = self.pick(
            *[record] * 6,
            json_array,
            json_array,
            self.json_value(),
            self.choice(malformed),
            self.choice(NUMBER_TEXTS),
        )
        return self.pick(*[text.encode()] * 25, None, b"5 \xb0C \xed\xa0\x80\xf0\x9f")

    def messages(self, count: int = 900) -> list[dict]:
        def make_metric() -> dict | None:
            metric = {
                "metric_name": self.pick("m", "m", "in/m", "", None),
                "value_type": self.choice(VALUE_TYPES),
                "value_text": self.choice(TEXTS),
                "time_ms": self.pick(
                    *[START // 1000] * 8, None, None, 999, 1000, 2**62
                ),
            }
            return self.pick(*[metric] * 9, None)

        systems = [
            self.pick(*MQTT_SYSTEMS, "hub", "spb", "unlisted") for _ in range(count)
        ]
        return [
            {
                "seq": index * 2,
                "recv_time": self.arrival(index, count),
                "system_name": system,
                "topic": self.choice(TOPICS),
                "payload": self.payload(system),
                "metrics": self.pick(
                    None, [], [make_metric()], [make_metric() for _ in range(4)]
                ),
            }
            for index, system in enumerate(systems)
        ]

    def readings(self, count: int = 700) -> list[dict]:
        return [
            {
                "seq": index * 5,
                "recv_time": self.arrival(index, count),
                "system_name": self.pick(*OPC_SYSTEMS, "ua", "ua2", "unlisted"),
                "node_id": self.pick(NODE_IDS[1], self.choice(NODE_IDS)),
                "opc_type": self.pick("UInt64", *OPC_TYPES),
                "value_text": self.pick(
                    "1", "1", None, INTEGER_TEXTS[-1], self.choice(TEXTS)
                ),
                "status_number": self.pick(*[0] * 8, None, 5, 0x80000000, 0x808C0000),
                "source_time": self.pick(
                    START, START, None, self.device_time(self.arrival(index, count))
                ),
                "server_time": self.pick(START, None, YEAR_1601),
            }
            for index in range(count)
        ]

    def polls(self, count: int = 500) -> list[dict]:
        def make_response() -> dict:
            fields = [
                {
                    "field_name": self.pick("x", "x", None),
                    "value_text": self.pick("1", None),
                }
                for _ in range(2)
            ]
            return self.pick(
                *[
                    {
                        "scalar_value": "40000",
                        "list_value": self.pick(None, []),
                        "struct_value": self.pick(None, []),
                    }
                ]
                * 3,
                {"scalar_value": self.choice(TEXTS)},
                {
                    "list_value": [self.pick("1", None), self.pick("2", None)],
                    "scalar_value": "9",
                },
                {"struct_value": fields, "list_value": ["8"]},
                {},
            )

        return [
            {
                "seq": index,
                "poll_time": self.pick(*[self.arrival(index, count)] * 30, 0),
                "system_name": self.pick("plc", "plc", *PLC_SYSTEMS),
                "address": self.pick(PLC_ADDRESSES[0], *PLC_ADDRESSES),
                **make_response(),
            }
            for index in range(count)
        ]

    def nodes(self) -> list[dict]:
        def make_parent_ref(index: int) -> dict | None:
            earlier_id = self.choice(["i=85", *NODE_IDS[max(0, index - 6) : index]])
            parent_id = self.pick(
                *[earlier_id] * 14,
                "i=85",
                self.choice(NODE_IDS),
                self.pick("i=86", "nowhere", None),
            )
            reference_type = self.pick(
                "Organizes",
                "Organizes",
                "HasComponent",
                "HasComponent",
                "HasProperty",
                "HasNotifier",
            )
            return self.pick(
                *[{"parent_id": parent_id, "reference_type": reference_type}] * 20, None
            )

        def make_node(
            system: str, node_id: str, parents: list | None, node_class: str = "Object"
        ) -> dict:
            return {
                "system_name": system,
                "node_id": node_id,
                "node_class": node_class,
                "browse_name": self.pick("a", "b", *NAMES),
                "display_name": self.pick(None, *NAMES),
                "data_type": self.choice(OPC_TYPES),
                "parents": parents,
            }

        def make_component_refs(*parent_ids: str) -> list[dict]:
            return [
                {"parent_id": parent_id, "reference_type": "HasComponent"}
                for parent_id in parent_ids
            ]

        node_classes = ["Object"] * 8 + ["Variable"] * 8 + ["Method"]
        records = [
            make_node(
                system,
                node_id,
                [make_parent_ref(index) for _ in range(self.pick(1, 1, 1, 2, 2))],
                self.choice(node_classes),
            )
            for system in OPC_SYSTEMS
            for index, node_id in enumerate(NODE_IDS)
        ]
        records += [
            make_node(
                "ua",
                f"deep{depth}",
                make_component_refs(f"deep{depth - 1}" if depth else "i=85"),
            )
            for depth in range(16)
        ]
        return records + [
            make_node(
                "ua",
                "bottom",
                make_component_refs("deep15", "deep15", "deep3"),
                "Variable",
            ),
            make_node("ua", "i=85", make_component_refs("deep2")),
            make_node("ua", "alone", None, "Variable"),
            make_node("ua", "self", make_component_refs("self", "i=85")),
            make_node("ua", "ring1", make_component_refs("ring2")),
            make_node("ua", "ring2", make_component_refs("ring1"), "Variable"),
            make_node("ua", "under_ring", make_component_refs("ring2"), "Variable"),
        ]

    def events(self, count: int = 400) -> list[dict]:
        return [
            {
                "seq": index * 7,
                "event_time": self.arrival(index, count),
                "client_id": self.pick("busy", "busy", f"client{self.randint(0, 9)}"),
                "event_kind": self.pick(
                    *["subscribe"] * 7, *["unsubscribe"] * 4, "disconnect", "ping"
                ),
                "topic_name": self.choice(
                    self.pick(POINT_NAMES, POINT_NAMES, DEVICE_NAMES, EDGE_CASE_NAMES)
                ),
            }
            for index in range(count)
        ]

    def requests(self, count: int = 1400) -> list[dict]:
        def make_request_fields(kind: str) -> dict:
            system_type, system = self.choice(POINT_TOPICS)[:2]
            if kind in ("read", "history"):
                return {
                    "system_type": self.pick(system_type, system_type, None),
                    "system_name": self.pick(*[system] * 9, None, "hub.a"),
                    "node_ids": self.choices(
                        [NODE_IDS[1], NODE_IDS[1], "a/b", "b", "c", "x y", "", None],
                        k=self.randint(0, 3),
                    ),
                    "logger_id": self.pick(
                        "sql", "sql", "sql_off", "flux", "flux2", "tree", "tree", None
                    ),
                    "from_iso": self.pick(
                        None,
                        None,
                        "1970-01-01T00:00:00Z",
                        "1970-01-01T00:00:00Z",
                        *TIME_TEXTS,
                    ),
                    "to_iso": self.pick(
                        *[None] * 6, "9999-12-31T23:59:59Z", *TIME_TEXTS
                    ),
                    "last_seconds": self.pick(
                        None, None, 0, -600, 600, 7200, 2**31 - 1
                    ),
                }
            if kind == "write":
                system_type, systems = self.pick(
                    (None, OPC_SYSTEMS),
                    ("Opc", OPC_SYSTEMS),
                    ("Mqtt", MQTT_SYSTEMS),
                    ("Plc", PLC_SYSTEMS),
                )
                return {
                    "system_type": system_type,
                    "system_name": self.pick(*systems, None),
                    "node_ids": self.choices(
                        [None, *(TOPICS if system_type == "Mqtt" else NODE_IDS)],
                        k=self.randint(0, 12),
                    ),
                    "node_values": self.pick(
                        *[self.choices(TEXTS + INTEGER_TEXTS * 4, k=10)] * 9, None
                    ),
                }
            if kind in ("browse", "find"):
                return {
                    "system_type": self.pick(None, "Opc", "Opc", "Mqtt"),
                    "system_name": self.pick(*OPC_SYSTEMS, "unlisted", None),
                    "node_ids": self.pick(
                        None,
                        [],
                        [None],
                        ["i=84"],
                        ["nowhere"],
                        ["ring2"],
                        *[self.sample(NODE_IDS, 2)] * 5,
                    ),
                    "name_filter": self.pick(
                        None,
                        None,
                        "a|b",
                        "a.*",
                        "",
                        "(a",
                        "a)(b",
                        "TEMP",
                        "(?i)TEMP",
                        "\\Qa-b",
                    ),
                }
            if kind == "publish":
                payload = self.payload("hub")
                return {
                    "topic": self.choice(POINT_NAMES * 3 + EDGE_CASE_NAMES),
                    "payload": payload and payload.decode(errors="replace"),
                }
            return {
                "topic": self.pick(
                    "Mqtt/hub/Path/a/b",
                    "Mqtt/hub/Path/",
                    f"Opc/ua/Node/{NODE_IDS[1]}",
                    "other",
                    None,
                ),
                "payload": self.choice(TEXTS),
                "server_time": self.pick(START, START + 1, None),
            }

        request_kinds = self.choices(
            [
                "read",
                "history",
                "history",
                "write",
                "browse",
                "find",
                "publish",
                "changed",
            ],
            k=count,
        )
        return [
            {
                "request_id": index,
                "request_time": self.arrival(index, count),
                "request_kind": kind,
                **make_request_fields(kind),
            }
            for index, kind in enumerate(request_kinds)
        ]

    def logs(self, count: int = 300) -> list[dict]:
        return [
            {
                "seq": index,
                "log_time": self.device_time(START),
                "component": self.pick(
                    "Opc/ua", "Opc/ua", "Opc/ua", "opc/ua", "Jdbc/sql"
                ),
                "log_level": "INFO",
                "message": self.choice(TEXTS),
            }
            for index in range(count)
        ]

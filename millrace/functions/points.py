"""Identifiers and predicates derived from a point's columns. A point is one value change under one topic name."""

# The value's address within its system, as an array and as a string.
ADDRESS_ITEMS = "IF(topic_type = 'Path', array_compact(browse_path), array(topic_node))"
ADDRESS = "IF(topic_type = 'Path', array_join(browse_path, '/'), topic_node)"

# Identifies the series within its system, regardless of how it was subscribed to.
NODEID = "IF(topic_node = '', array_join(browse_path, '/'), topic_node)"

# Fully qualified name that identifies the value across all systems.
FULL_NAME = f"concat_ws('/', system_type, system_name, topic_type, {ADDRESS})"

HAS_VALUE = "(value_text IS NOT NULL)"

# Devices without a clock report the Unix epoch or the year 1601.
HAS_TIME = "(source_time >= timestamp_seconds(1))"

IS_LOGGABLE = f"({HAS_VALUE} AND {HAS_TIME})"

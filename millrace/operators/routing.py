"""Routing of points and messages to subscribers, and mapping of output topic names."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from millrace.config import Logger, SubscriptionRule
from millrace.frames import (
    extend,
    create_small_dataframe,
    project,
    aggregate_by,
    union_all,
)
from millrace.functions.literals import literal, is_in, switch
from millrace.functions.paths import matches_any, wildcard_regex
from millrace.functions.points import ADDRESS, HAS_VALUE, IS_LOGGABLE
from millrace.operators.lookups import Lookup
from millrace.operators.topic_names import IS_DEVICE_TOPIC, parse_topic_names
from millrace.workspace import checkpoint

_MAX_PATHS_IN_FILTER = 32


def filter_subscribed_points(points: DataFrame, loggers: Iterable[Logger]) -> DataFrame:
    """Return the points that at least one logger subscribes to. The filter is pushed down to the file scan."""
    topics = {topic for logger in loggers for topic in logger.topics}
    return points.where(f"data_format = 'Json' AND {is_in('topic_name', topics)}")


def taken_by(points: DataFrame, loggers: Iterable[Logger]) -> DataFrame:
    """Return the subscribed points that can be logged: those with a value and a valid source time."""
    return filter_subscribed_points(points, loggers).where(IS_LOGGABLE)


def served_by(points: DataFrame, servers: Iterable[Logger]) -> DataFrame:
    """Return the subscribed points that an OPC UA server exposes: those with a value, regardless of timestamp."""
    return filter_subscribed_points(points, servers).where(HAS_VALUE)


def fan_out(df: DataFrame, loggers: Iterable[Logger]) -> DataFrame:
    """Replicate each row, with a `logger_id`, for every logger that subscribes to its `topic_name`."""
    routes = [
        (topic, logger.logger_id) for logger in loggers for topic in logger.topics
    ]
    routing_table = create_small_dataframe(
        df.sparkSession, routes, "topic_name string, logger_id string"
    )
    return df.join(broadcast(routing_table), "topic_name")


def build_topic_table(
    spark: SparkSession, rules: Iterable[SubscriptionRule]
) -> DataFrame:
    """Build a DataFrame of the rules' topic names and their parsed components."""
    columns = (
        "topic_name",
        "system_name",
        "topic_type",
        "topic_path",
        "topic_node",
        "data_format",
    )
    return create_small_dataframe(
        spark,
        map(attrgetter(*columns), rules),
        ", ".join(f"{name} string" for name in columns),
    )


def filter_by_rules(
    messages: DataFrame, rules: Iterable[SubscriptionRule]
) -> DataFrame:
    """Return the broker messages whose topic matches at least one MQTT rule of their system.

    Small rule sets are applied as a filter. Large ones are matched against the distinct topics instead, so each
    message costs one lookup.
    """
    rules = list(rules)
    paths_by_system = defaultdict(set)
    for rule in rules:
        paths_by_system[rule.system_name].add(rule.topic_path)
    if (
        not messages.isStreaming
        and max(map(len, paths_by_system.values()), default=0) > _MAX_PATHS_IN_FILTER
    ):
        join_keys = ["system_name", "topic"]
        paths = build_topic_table(messages.sparkSession, rules)
        matched = match_topics(
            messages.select(join_keys).distinct(),
            paths.select(join_keys[0], "topic_path"),
            bounded=True,
        )
        topic_lookup = Lookup(matched.select(join_keys).distinct())
        return topic_lookup.join_to(messages, join_keys, "seq", "left_semi").select(
            messages.columns
        )
    predicates = {
        system: matches_any("topic", paths) for system, paths in paths_by_system.items()
    }
    return messages.where(switch("system_name", predicates, "false"))


def explode_by_rule(
    messages: DataFrame, rules: Iterable[SubscriptionRule]
) -> DataFrame:
    """Return one row per broker message and matching MQTT rule, adding `topic_name` and `topic_path`.

    Rules are matched once per distinct topic. A stream's topics are not known up front, so it is matched per message.
    """
    rules = build_topic_table(messages.sparkSession, rules).selectExpr(
        "system_name", "topic_name", "topic_path"
    )
    if messages.isStreaming:
        return match_topics(messages, rules, bounded=True)
    join_keys = ["system_name", "topic"]
    return Lookup(
        match_topics(messages.selectExpr(*join_keys).distinct(), rules, bounded=True)
    ).join_to(messages, join_keys, "seq")


def match_topics(
    topics: DataFrame, subscriptions: DataFrame, bounded: bool = False
) -> DataFrame:
    """Join distinct topics (`system_name`, `topic`) to the subscriptions whose wildcard `topic_path` matches.

    Both sides may be large, so this avoids a cross join. A path's *shape* locates its literal parts: whole levels,
    indexed from either end, plus its prefix and suffix. A system has many paths but few shapes. For each shape, those
    parts of a topic are hashed into an equi-join key, and only the joined candidates are checked with the full regex.
    `bounded` indicates that the subscriptions come from the configuration.
    """
    levels = "split(topic_path, '/')"
    levels_before_hash = "size(split(substring_index(topic_path, '#', 1), '/'))"
    levels_after_hash = "size(split(substring_index(topic_path, '#', -1), '/'))"
    shape = rf"""named_struct(
        'places', array_compact(transform({levels}, (level, i) -> CASE WHEN level RLIKE '[+#]' THEN NULL
            WHEN i < {levels_before_hash} THEN i + 1
            WHEN size({levels}) - i < {levels_after_hash} THEN i - size({levels}) END)),
        'head', length(regexp_extract(topic_path, r'\A([^+#]*[^+#/])[+#]')),
        'tail', length(regexp_extract(topic_path, r'[+#]([^+#/][^+#]*)\z')))"""
    patterns = extend(subscriptions, _shape=shape, _regex=wildcard_regex("topic_path"))
    path_lookup = Lookup(_with_match_hash(patterns, "topic_path"), bounded)
    shape_lookup = Lookup(
        path_lookup.table.selectExpr("system_name", "_shape").distinct(), bounded
    )
    hashed_topics = _with_match_hash(
        shape_lookup.join_to(topics, ["system_name"], "topic"), "topic"
    )
    candidates = path_lookup.join_to(
        hashed_topics, ["system_name", "_shape", "_pinned"], "topic"
    )
    return candidates.where("topic RLIKE _regex").drop("_shape", "_pinned", "_regex")


def route_messages(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per distinct message and matching subscription. Wildcards are evaluated once per topic."""
    join_keys = ["system_name", "topic"]
    matches = Lookup(
        match_topics(messages.selectExpr(*join_keys).distinct(), subscriptions)
    )
    return matches.join_to(messages.distinct(), join_keys, "seq")


def compute_topic_coverage(topics: DataFrame, loggers: Iterable[Logger]) -> DataFrame:
    """For each distinct topic, count the matching rules, matching loggers, and loggers that match more than once."""
    mqtt_rules = {
        (rule.system_name, logger.logger_id, rule.topic_name, rule.topic_path)
        for logger in loggers
        for rule in logger.rules
        if (rule.system_type, rule.data_format) == ("Mqtt", "Json")
    }
    schema = "system_name string, _logger string, _name string, topic_path string"
    topics = checkpoint(topics)
    matched = union_all(
        [
            topics,
            match_topics(
                topics,
                create_small_dataframe(topics.sparkSession, mqtt_rules, schema),
                bounded=True,
            ),
        ]
    )
    return aggregate_by(
        aggregate_by(matched, [*topics.columns, "_logger"], _rules="count(_name)"),
        topics.columns,
        rule_count="sum(_rules)",
        logger_count="count(_logger)",
        doubled_loggers="count_if(_rules > 1)",
    )


def validate_rules(
    rules: DataFrame, loggers: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Parse each rule's topic and add a `verdict`: `active`, or the first reason the rule has no effect."""
    system_key = ["system_type", "system_name"]
    parsed = parse_topic_names(rules, "topic")
    joined = parsed.join(
        project(loggers, "logger_id", logger_on="enabled IS NOT FALSE"),
        "logger_id",
        "left",
    ).join(
        project(drivers, *system_key, driver_on="enabled IS NOT FALSE"),
        system_key,
        "left",
    )
    verdict = f"""CASE WHEN logger_on IS NULL THEN 'no_logger'
        WHEN NOT logger_on THEN 'logger_disabled'
        WHEN topic IS NULL THEN 'no_topic'
        WHEN NOT {IS_DEVICE_TOPIC} THEN 'bad_topic'
        WHEN data_format = 'Value' THEN 'value_format'
        WHEN driver_on IS NULL THEN 'no_driver'
        WHEN NOT driver_on THEN 'driver_disabled'
        WHEN rule_id > min(rule_id) OVER (PARTITION BY logger_id, topic) THEN 'duplicate'
        ELSE 'active' END"""
    return project(joined, *parsed.columns, verdict=verdict)


def with_unified_topic(points: DataFrame, logger: Logger) -> DataFrame:
    """Add `out_topic`, the topic to which an MQTT logger republishes a point.

    A rule's target overrides the topic name. A trailing wildcard in the target expands to whatever the rule's last
    wildcard matched. Without a target, the topic is `<destination>/<system>/<address>`.
    """
    targets = create_small_dataframe(
        points.sparkSession, logger.targets.items(), "topic_name string, _target string"
    )
    with_targets = extend(
        points.join(broadcast(targets), "topic_name", "left"),
        _address=ADDRESS,
        _stem="left(topic_path, length(topic_path) - 1)",
        _open="endswith(topic_path, '+') OR endswith(topic_path, '#') AND size(array_compact(browse_path)) > 0",
    )
    suffix = "IF(_open, IF(startswith(_address, _stem), substr(_address, length(_stem) + 1), _address), topic_node)"
    prefix = literal(logger.destination or None)
    out_topic = f"""CASE WHEN _target IS NULL THEN concat_ws('/', {prefix}, system_name, _address)
        WHEN right(_target, 1) IN ('#', '+') THEN concat(left(_target, length(_target) - 1), {suffix})
        ELSE _target END"""
    return project(with_targets, *points.columns, out_topic=out_topic)


def _with_match_hash(df: DataFrame, column: str) -> DataFrame:
    levels = f"transform(_shape.places, place -> split_part({column}, '/', place))"
    return extend(
        df,
        _pinned=f"xxhash64({levels}, left({column}, _shape.head), right({column}, _shape.tail))",
    )

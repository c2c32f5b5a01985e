"""Millrace: industrial telemetry on Spark.

Device traffic (MQTT, OPC UA, PLC) is decoded into points, routed by topic name, stored in each consumer's schema,
and queried. `millrace.plans` contains the runnable jobs; the other packages provide their DataFrame building blocks.
"""

__version__ = "0.1.0"

"""fleetpulse: connected-vehicle traffic analytics on Spark.

Vehicles publish JSON readings to a topic. fleetpulse turns the raw messages
into typed telemetry, keeps the first record ever to arrive for each vehicle,
and counts those vehicles per (route, vehicle type): as running totals and in
tumbling time windows. Every operator is a plain DataFrame function that works
on batch tables; the ``streaming`` package runs the same logic as checkpointed
Structured Streaming queries.
"""

__version__ = "0.1.0"

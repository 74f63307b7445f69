"""Structured Streaming forms of the traffic job: keyed state, staged first sightings, checkpointed sinks."""

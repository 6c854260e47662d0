"""Readers and decoders for the raw inputs: Kafka topic dumps, change feeds, socket lines."""

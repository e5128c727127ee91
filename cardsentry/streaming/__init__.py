"""Micro-batch ingestion and alerting over a stream of arriving deliveries."""

__all__ = []

"""Detect per-company traffic spikes in the access logs of a filing archive."""

from logspike.rule import AlertRule

__all__ = ["AlertRule"]

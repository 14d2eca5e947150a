"""Readers for the raw exports."""

from shoplens.sources.events import (
    preview,
    read_catalog,
    read_events,
    read_shards,
    read_users,
    shard_paths,
)

__all__ = ["preview", "read_catalog", "read_events", "read_shards", "read_users", "shard_paths"]

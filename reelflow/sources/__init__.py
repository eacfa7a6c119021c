"""Readers and declared schemas."""

from reelflow.sources import schemas
from reelflow.sources.readers import (
    landed_path,
    read_csv,
    read_exported,
    read_json,
    read_landed,
    stream_landed,
)

__all__ = [
    "schemas",
    "landed_path",
    "read_csv",
    "read_exported",
    "read_json",
    "read_landed",
    "stream_landed",
]

"""Intermediate tables and arrays in the cluster's shared folder, where every executor finds them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from farebox.session import fresh_root
from farebox.session import stored as stored


_caches: list = []


def kept_by_worker(maxsize: int) -> Callable[[Callable], Callable]:
    """Keep a function's latest results in the Python worker for its next tasks, until a step calls ``release_memory``."""
    def keep(function: Callable) -> Callable:
        _caches.append(lru_cache(maxsize=maxsize)(function))
        return _caches[-1]

    return keep


def release_memory() -> None:
    """Drop what earlier steps keep in this Python worker.

    Spark reuses its workers, so a vocabulary with hundreds of thousands of known words would take up their memory in all later steps.
    """
    for cache in _caches:
        cache.cache_clear()
    pa.default_memory_pool().release_unused()


def mounted_root(spark: SparkSession, label: str) -> str:
    """A new folder for memory-mapped files; the shared folder must be mounted at the same path on all machines."""
    url = urlparse(fresh_root(spark, label))
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted shared folder, not {url.scheme}://")
    path = unquote(url.path)
    os.makedirs(path, exist_ok=True)
    return path


def save_array(path: str, array: np.ndarray) -> None:
    """Write ``array`` under a passing name first, so that a task run twice leaves one whole file."""
    passing = f"{path}.{uuid.uuid4().hex}"
    with open(passing, "wb") as f:
        np.save(f, array)
    os.replace(passing, path)


@kept_by_worker(maxsize=4096)
def mapped(path: str) -> np.ndarray:
    """The array at ``path``, mapped into memory: only the pages that are read are loaded."""
    array = np.load(path, mmap_mode="r")
    return array.view(np.ndarray)

"""32-bit MurmurHash2 (Kafka's default key partitioner) over UTF-8 key bytes.

Spark's built-in hashes (Murmur3, xxHash64, CRC32) give different partitions,
so the hash is computed in an Arrow-batched pandas UDF: each batch's keys are
hashed together with numpy 32-bit arithmetic, one pass per 4-byte word
position across all keys, with no per-row Python.  The modulo and sign rules
of the partitioner stay in Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 constants used by Kafka's partitioner: seed, multiplier, shift.
SEED = 0x9747B28C
M = 0x5BD1E995
R = 24


def murmur2_batch(keys: pd.Series) -> np.ndarray:
    """Signed 32-bit MurmurHash2 of each key's UTF-8 bytes (null hashes as '')."""
    arr = pa.array(keys.fillna(""), type=pa.string()).cast(pa.binary())
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32, count=len(arr) + 1, offset=arr.offset * 4)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    data = np.concatenate([data, np.zeros(4, np.uint8)])
    starts = offsets[:-1].astype(np.int64)
    lengths = (offsets[1:] - offsets[:-1]).astype(np.int64)
    n_words = lengths // 4
    m = np.uint32(M)
    with np.errstate(over="ignore"):
        h = np.uint32(SEED) ^ lengths.astype(np.uint32)
        for w in range(int(n_words.max()) if len(n_words) else 0):
            active = n_words > w
            at = starts[active] + 4 * w
            k = (data[at].astype(np.uint32) | (data[at + 1].astype(np.uint32) << np.uint32(8))
                 | (data[at + 2].astype(np.uint32) << np.uint32(16))
                 | (data[at + 3].astype(np.uint32) << np.uint32(24)))
            k = k * m
            k ^= k >> np.uint32(R)
            k = k * m
            h[active] = (h[active] * m) ^ k
        # The last one to three bytes are mixed in as one little-endian value.
        rest = lengths % 4
        base = starts + 4 * n_words
        tail = np.zeros(len(h), np.uint32)
        for b in (2, 1, 0):
            sel = rest > b
            tail[sel] |= data[base[sel] + b].astype(np.uint32) << np.uint32(8 * b)
        has = rest > 0
        h[has] = (h[has] ^ tail[has]) * m
        h ^= h >> np.uint32(13)
        h = h * m
        h ^= h >> np.uint32(15)
    return h.view(np.int32)


def _hash_keys(keys: pd.Series) -> pd.Series:
    return pd.Series(murmur2_batch(keys), index=keys.index)


_UDF = []


def murmur2(key: Column) -> Column:
    """Signed 32-bit MurmurHash2 of the UTF-8 bytes of a string column."""
    if not _UDF:  # created on first use: defining a UDF needs an active session
        _UDF.append(F.pandas_udf(_hash_keys, "int"))
    return _UDF[0](key)


def kafka_partition(key: Column, n: int) -> Column:
    """abs(murmur2(key)) mod n with Java's 32-bit int semantics."""
    h = murmur2(key).cast("long")
    # Math.abs(Integer.MIN_VALUE) stays negative in Java.
    a = F.when(h == F.lit(-(1 << 31)), h).otherwise(F.abs(h))
    return (a % F.lit(n)).cast("int")

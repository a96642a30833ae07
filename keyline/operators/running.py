"""Running sums over blocks of readings, as arrays within one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_ROWS = 200_000


def _group_numbers(table: pa.Table, by: list[str]) -> np.ndarray:
    """Numbers 0, 1, ... for the groups of rows that are equal in ``by`` and lie together."""
    changes = np.zeros(len(table), dtype=bool)
    for name in by:
        codes = pa.concat_arrays(table[name].chunks).dictionary_encode(null_encoding="encode").indices.to_numpy()
        changes[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(changes)


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str], rows: int = GROUP_ROWS) -> Iterator[pa.Table]:
    """Sorted ``batches`` as tables of about ``rows`` rows that never cut a group of rows equal in ``by``."""
    held, n, enough = [], 0, rows
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n >= enough:
            table = pa.Table.from_batches(held)
            groups = _group_numbers(table, by)
            last = int(np.searchsorted(groups, groups[-1]))
            if last:
                yield table.slice(0, last)
            held, n = table.slice(last).to_batches(), n - last
            enough = max(rows, 2 * n)  # a group larger than that is looked through only as often as it doubles
    if n:
        yield pa.Table.from_batches(held)


def _longs(table: pa.Table, name: str, null: int) -> np.ndarray:
    return table[name].fill_null(null).to_numpy()


def block_sums(table: pa.Table, key: str, values: list[str], size_ms: int, block_ms: int) -> pa.Table:
    """The windows of ``sliding_sums`` that start in the blocks ``_b`` of ``table``, which holds whole blocks.

    ``_t`` is a row's time and ``_late`` the first window start it isn't too late for, if there is one.
    """
    group = _group_numbers(table, ["_b", key])
    t, late = _longs(table, "_t", 0), _longs(table, "_late", np.iinfo(np.int64).min)
    begin = _longs(table, "_b", 0) * block_ms
    # Times as offsets in their block, and the blocks one after another: one sorted axis for all.
    t, late = t - begin, np.where(late < begin - size_ms, -size_ms, late - begin)
    first = np.maximum(np.maximum(t - size_ms, late), 0)
    counts = np.flatnonzero((late <= t) & (first < block_ms) & (t >= 0))
    starts = np.concatenate([np.maximum(t - size_ms, -begin), t + 1])
    opener = np.tile(np.arange(len(t)), 2)
    opens = (starts >= late[opener]) & (starts >= 0) & (starts < block_ms)
    starts, opener = starts[opens], opener[opens]
    width = int(max(t.max(initial=0), starts.max(initial=0), first[counts].max(initial=0))) + 2
    axis = group * width

    order = np.argsort(axis[opener] + starts, kind="stable")
    starts, opener = starts[order], opener[order]
    at = axis[opener] + starts
    new = np.flatnonzero(np.diff(at, prepend=-1))
    at, window = at[new], opener[new]
    added, ended = axis[counts] + first[counts], axis[counts] + t[counts] + 1
    by_begin, by_end = np.argsort(added, kind="stable"), np.argsort(ended, kind="stable")
    begun, over = (np.searchsorted(x[o], at, "right") for x, o in ((added, by_begin), (ended, by_end)))
    held = np.flatnonzero(begun > over)

    def so_far(of_row: np.ndarray, order: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(of_row[counts][order])])[n[held]]

    sums, opened = [], []
    for name in values:
        value, known = _longs(table, name, 0), table[name].is_valid().to_numpy()
        total = so_far(value, by_begin, begun) - so_far(value, by_end, over)
        by_openers = np.add.reduceat(value[opener], new)[held] if len(new) else total
        if known.all():
            sums.append(pa.array(total))
            opened.append(pa.array(by_openers))
        else:
            # A sum is null as long as no row of its block had a value.
            before = np.searchsorted(added[by_begin], axis[window], "left")
            sums.append(pa.array(total, mask=so_far(known, by_begin, begun) == so_far(known, by_begin, before)))
            opened.append(pa.array(by_openers, mask=~np.logical_or.reduceat(known[opener], new)[held] if len(new) else None))
    window = window[held]
    return pa.table([table[key].take(pa.array(window)), pa.array(at[held] - axis[window] + begin[window]), *sums,
                     pa.StructArray.from_arrays(opened, values)], [key, "window_start", *values, "opened"])

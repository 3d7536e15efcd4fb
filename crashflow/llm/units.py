"""Splits texts into short units that tokenise independently, and remembers each unit's ids.

Byte-level BPE never merges across a single space with other text on both
sides: the space opens the next piece. So a text can be cut there, and as most
units recur, a worker tokenises each distinct unit once.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd


def in_chunks(batches: Iterable[pd.DataFrame], text: str, max_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about `max_chars` characters, so that memory follows text volume, not row count."""
    for batch in batches:
        if len(batch):
            at = batch[text].fillna("").str.len().cumsum() // max_chars
            for _, chunk in batch.groupby(at.to_numpy(), sort=False):
                yield chunk


class UnitEncoder:
    """Encodes texts to ids in little-endian unsigned 32-bit form.

    `encode_whole` returns the ids of each text as bytes; `encode_spaced` does
    so for distinct units that neither start nor end with white space, each
    with a space put before it. At most `max_units` units are remembered; the
    memory starts anew beyond that.
    """

    def __init__(
        self,
        encode_whole: Callable[[list[str]], list[bytes]],
        encode_spaced: Callable[[list[str]], list[bytes]],
        max_units: int = 1_000_000,
    ):
        self.encode_whole = encode_whole
        self.encode_spaced = encode_spaced
        self.max_units = max_units
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(itertools.count().__next__)  # unit -> its place in `ids`
        self.ids: list[bytes | None] = []

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > self.max_units:
            self._forget()
        number = self.number.__getitem__
        numbered = [list(map(number, t.split(" "))) for t in texts]
        new = list(itertools.islice(self.number, len(self.ids), None))
        # White space at a unit's edge may belong to a longer run; such units have no ids of their own.
        inner = [u for u in new if u and not (u[0].isspace() or u[-1].isspace())]
        found = dict(zip(inner, self.encode_spaced(inner))) if inner else {}
        self.ids.extend(map(found.get, new))
        heads = self.encode_whole([t.split(" ", 1)[0] for t in texts])
        ids = self.ids.__getitem__
        out = []
        for text, head, units in zip(texts, heads, numbered):
            try:
                out.append(head + b"".join(map(ids, units[1:])))
            except TypeError:
                out.append(self.encode_whole([text])[0])
        return out

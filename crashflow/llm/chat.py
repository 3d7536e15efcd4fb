"""Formats conversations as training text and proves that they can be read back.

A turn is written as

    ### role:
    text
    </turn>

A deterministic parser reads every written turn back. If role and text do not
come back unchanged, because the text itself holds "###" or "</turn>", the
conflicting strings get a backslash before them and the turn is read again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "\n</turn>\n"
_TURN = re.compile(r"### (?P<role>(?:[^\\:\n]|\\.)*):\n(?P<text>.*?)\n</turn>\n", re.S)
_CONTROL = re.compile(r"\\*(?:###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:###|</turn>))")
_ROLE_SIGNS = {"\\": "\\\\", ":": "\\.", "\n": "\\n"}
_ROLE_ESCAPES = {"\\\\": "\\", "\\.": ":", "\\n": "\n"}


def escape(text: str) -> str:
    """One more backslash before every control string, in front of those that are there."""
    return _CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end enclose the text as it is written."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        role = re.sub(r"\\.", lambda m: _ROLE_ESCAPES.get(m[0], m[0]), found["role"])
        turns.append((role, unescape(found["text"]), found.start("text"), found.end("text")))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The written turn, and where its text starts and ends in it."""
    for name, body in (
        (role, text),
        (role, escape(text)),
        ("".join(_ROLE_SIGNS.get(c, c) for c in role), escape(text)),
    ):
        written = f"{OPEN}{name}:\n{body}{CLOSE}"
        try:
            turns = parse(written)
        except ValueError:
            continue
        if [turn[:2] for turn in turns] == [(role, text)]:
            return written, turns[0][2], turns[0][3]
    raise ValueError("the turn cannot be written so that it reads back unchanged")


def format_turns(turns: DataFrame, role: str = "role", text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """The caller's rows with `formatted`, `loss_start` and `loss_end` added (columns of these names are replaced).

    A conversation's training text is its formatted turns in order. The loss
    mask of a turn are the characters from `loss_start` up to `loss_end`: the
    text of `learn_from` turns, else none. A null role or text counts as empty.
    """

    @F.pandas_udf("formatted string, loss_start long, loss_end long")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for own_role, own_text in zip(roles, texts):
            written, start, end = render(own_role, own_text)
            rows.append((written, start, end if own_role == learn_from else start))
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])

    rest = turns.drop("formatted", "loss_start", "loss_end")
    value = formatted(F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit("")))
    return rest.select("*", value.alias("_written")).select(*[f"`{c}`" for c in rest.columns], "_written.*")


def digest_conversations(formatted: DataFrame, key: str = "conv_id", order: tuple[str, ...] = ("turn", "role", "text")) -> DataFrame:
    """One row per conversation with sizes and checksums of what the formatted turns read back as.

    Turns follow `order`; equal turns are all counted. A task reads its
    conversations turn by turn and keeps running checksums only, so that a
    very long conversation needs no more memory than a short one.
    """
    columns = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = object(), None, []

        def close() -> None:
            if state:
                done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        for batch in batches:
            for own, written, start, end in zip(batch["key"], batch["formatted"], batch["loss_start"], batch["loss_end"]):
                own = None if pd.isna(own) else own
                if own != current:
                    close()
                    current, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse(written):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(written[int(start):int(end)])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(written)
            yield pd.DataFrame(done, columns=columns)
            done = []
        close()
        yield pd.DataFrame(done, columns=columns)

    kind = formatted.schema[key].dataType.simpleString()
    rows = formatted.select(F.col(f"`{key}`").alias("key"), *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(order)],
                            "formatted", "loss_start", "loss_end")
    placed = rows.repartition("key").sortWithinPartitions("key", *[f"_{i}" for i in range(len(order))])
    return placed.mapInPandas(
        run, f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

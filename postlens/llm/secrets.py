"""Secret scan: one automaton pass over the bytes finds where the matches of all rules end.

The rules' patterns are compiled into one minimal automaton that reads each byte once, whatever the
number of rules. From each end an automaton of that rule alone goes back to the start of the match.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.automaton import Automaton, compile_patterns, first_byte, scan
from postlens.llm.blocks import text_blocks


class Rule(NamedTuple):
    """``group`` of a match of ``pattern`` must have at least ``least`` characters, or the match is dropped.

    A pattern ends in a repeated class or in a fixed text, and holds no shorter match of itself that ends before.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords and keys, cloud access ids and long hexadecimal keys; then published token formats.
BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}"),
]
MORE_RULES = [
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", "gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
]


class Scanner(NamedTuple):
    """Rules, the automaton of them all, and for each rule one that goes from a match's end to its start."""

    rules: list[Rule]
    ends: Automaton
    starts: list[Automaton]

    @classmethod
    def of(cls, rules: list[Rule]) -> Scanner:
        return cls(rules, compile_patterns([r.pattern for r in rules]), [compile_patterns([r.pattern], backwards=True) for r in rules])

    def spans(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, start, rule number, end) in bytes: leftmost matches, which do not overlap, of each rule in each text."""
        where, bits = scan(self.ends, data)
        texts = np.searchsorted(ends, where, "right") - 1
        for k, rule in enumerate(self.rules):
            own = np.flatnonzero(bits >> k & 1)
            at, text = where[own] + 1, texts[own]
            last = np.append((np.diff(at) > 1) | (np.diff(text) > 0), True)[:len(at)]  # the match does not go on
            done = 0
            for end, i in zip(at[last].tolist(), text[last].tolist()):
                start = first_byte(self.starts[k], data, max(done, int(ends[i])), end)
                if start is not None:
                    done = end
                    group = re.fullmatch(rule.pattern.encode(), data[start:end].tobytes())[rule.group] if rule.group else range(start, end)
                    if len(group) >= rule.least:
                        yield i, start, k, end


def find_secrets(docs: DataFrame, more: list[Rule] | None = None) -> DataFrame:
    """Secrets in each row's whole text.

    Returns doc_id, n_assign, n_access and n_hex (spans by base rule), base_sha256 (of their
    ``kind:start:end``, comma-joined) and spans (the same text for all rules, ``more`` included).
    Positions count characters. A null text holds nothing. Each row gives one row, repeated ones too;
    other columns are not read.
    """
    rules = BASE_RULES + (MORE_RULES if more is None else more)
    scanner, base = Scanner.of(rules), len(BASE_RULES)

    def run(batches):
        for block in text_blocks(batches):
            n = len(block.ends) - 1
            counts, digests, texts = np.zeros((base, n), np.int64), [hashlib.sha256(b"").hexdigest()] * n, [""] * n
            chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            for i, spans in groupby(sorted(scanner.spans(block.data, block.ends)), itemgetter(0)):
                first = chars[block.ends[i]]
                named = [(k, f"{rules[k].kind}:{chars[start] - first}:{chars[end] - first}") for _, start, k, end in spans]
                texts[i] = ",".join(name for _, name in named)
                digests[i] = hashlib.sha256(",".join(name for k, name in named if k < base).encode()).hexdigest()
                for k, _ in named:
                    if k < base:
                        counts[k, i] += 1
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")

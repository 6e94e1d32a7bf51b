"""Quality rules as a ledger: every rule is evaluated once, policies only read its bits.

``measure`` writes one row per document with its measurements and ``failures``, a bit mask with one
bit per failed rule. ``apply_policy`` decides what to keep by a versioned policy, which is a set of
rules, and ``ablate`` counts what each rule of a policy rejects, alone or together with others.
Both work on the ledger with bitwise operations; no text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import unused
from .words import Texts, runs_of, texts_of

#: Measurements of the ledger, all BIGINT.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_letters", "n_capitals", "n_bangs",
)

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _n(name: str) -> Column:
    return F.col(name)


def rules() -> dict[str, Column]:
    """Failure condition of each rule by name; the position in the dict is the bit in the ledger."""
    return {
        "few_words": _n("n_words") < 50,
        "repeated_words": 100 * _n("n_repeat_words") > 50 * _n("n_words"),
        "symbols": 100 * _n("n_symbols") > 30 * _n("n_words"),
        "shouting": (10 * _n("n_capitals") > 7 * _n("n_letters"))
        & (2 * _n("n_bangs") > _n("n_words")),
        "repeated_lines": 2 * _n("n_dup_lines") > _n("n_lines"),
        "long_words": _n("word_chars") > 40 * _n("n_words"),
    }


#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "shouting", "repeated_lines", "long_words"),
}


def mask_of(names: tuple[str, ...]) -> int:
    """Bit mask of the named rules."""
    order = list(rules())
    return sum(1 << order.index(name) for name in names)


def _repeat_words(part: Texts, hashes: np.ndarray) -> np.ndarray:
    """Marks the words in three-word windows that their text holds twice or more."""
    marks = np.zeros(len(hashes), bool)
    windows = runs_of(hashes, 3)
    text = np.repeat(np.arange(len(part)), np.diff(part.word_edges))
    at = np.flatnonzero(text[2:] == text[:-2])
    if len(at):
        keys = windows[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        found = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        for shift in range(3):
            marks[found + shift] = True
    return marks


def _lines(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those equal to an earlier line of the text."""
    if not len(part.starts):
        return np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
    breaks = np.flatnonzero(part.data == 10)
    starts = np.unique(np.concatenate([part.edges[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    bounds = np.append(starts[1:], len(part.data))
    ends = bounds - (part.data[bounds - 1] == 10)  # without the line feed
    full = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(part.edges, starts, side="right") - 1
    keys = part.span_hashes(starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    repeated = np.ones(len(keys), bool)
    repeated[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(text, minlength=len(part)), np.bincount(text[repeated], minlength=len(part))


def _measurements(texts: pa.Array) -> dict[str, np.ndarray]:
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for part in texts_of(texts):
        data, edges = part.data, part.edges
        lengths = part.ends - part.starts
        tails = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80, dtype=np.int64)])
        chars = lengths - (tails[part.ends] - tails[part.starts])
        capitals = (data >= 65) & (data <= 90)
        lines, dup_lines = _lines(part)
        values = {
            "n_words": np.diff(part.word_edges),
            "word_chars": part.per_text(chars, part.word_edges),
            "n_symbols": part.per_text(_SYMBOLS[data], edges),
            "n_lines": lines,
            "n_dup_lines": dup_lines,
            "n_repeat_words": part.per_text(
                _repeat_words(part, part.word_hashes()), part.word_edges
            ),
            "n_letters": part.per_text(capitals | ((data >= 97) & (data <= 122)), edges),
            "n_capitals": part.per_text(capitals, edges),
            "n_bangs": part.per_text(data == 33, edges),
        }
        for name, value in values.items():
            found[name].append(value)
    return {name: np.concatenate(parts) for name, parts in found.items()}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Ledger of the documents: their columns, the measurements and ``failures``.

    Null texts measure as empty. Repeated rows get a row each. Columns of the input that share a
    name with a measurement or ``failures`` are replaced. An empty table gives an empty ledger.
    """
    kept = docs.drop(*(name for name in (*MEASURES, "failures") if name != text))
    names = kept.columns
    fields = ", ".join(f"{name} bigint" for name in MEASURES)

    @F.arrow_udf(f"struct<{fields.replace(' bigint', ':bigint')}>")
    def measured(texts: pa.Array) -> pa.Array:
        values = _measurements(texts)
        return pa.StructArray.from_arrays([pa.array(values[x]) for x in MEASURES], list(MEASURES))

    failures = F.lit(0).cast("long")
    for bit, failed in enumerate(rules().values()):
        failures = failures.bitwiseOR(F.when(failed, F.lit(1 << bit)).otherwise(0).cast("long"))
    (found,) = unused(kept, "found")
    return (
        kept.select(*(F.col(f"`{x}`") for x in names), measured(F.col(f"`{text}`")).alias(found))
        .select(*(F.col(f"`{x}`") for x in names), f"{found}.*")
        .withColumn("failures", failures)
    )


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) != 0


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``kept``: false for rows that fail a rule of the policy."""
    return ledger.withColumn("kept", ~fails(policy))


def ablate(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents it rejects, and those that only it rejects.

    The second number is what the policy would keep in addition without the rule.
    """
    mask = mask_of(POLICIES[policy])
    bits = {name: mask_of((name,)) for name in POLICIES[policy]}
    counts = ledger.agg(
        *(F.count_if(F.col("failures").bitwiseAND(F.lit(b)) != 0).alias(f"{n}_all") for n, b in bits.items()),
        *(F.count_if(F.col("failures").bitwiseAND(F.lit(mask)) == b).alias(f"{n}_only") for n, b in bits.items()),
    )
    rows = F.array(
        *(
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"{name}_all").alias("rejected"),
                F.col(f"{name}_only").alias("rejected_alone"),
            )
            for name in bits
        )
    )
    return counts.select(F.inline(rows))

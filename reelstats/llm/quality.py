"""Quality rules: an ordered list of threshold conditions, learned from labelled documents.

Sequential covering: a rule grows one condition at a time on two thirds of the labelled rows, by
information gain, and is cut back on the rest; the rows that it rejects are set aside and the next
rule is learned on what remains. The list is emitted as one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm import totals
from reelstats.llm import words as W

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Labelled documents that the rules are learned from, chosen by a hash of doc_id if there are more.
MOST_LABELLED = 20_000
#: Fewest words of a document, and the largest share (%) of words in repeated five-word windows.
LEAST_WORDS, MOST_REPEATED = 10, 20

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaims", "n_lines", "n_distinct")

#: Shares that conditions may test, by name.
FEATURES = {
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "exclaim_share": "try_divide(n_exclaims, n_words)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "distinct_share": "try_divide(n_distinct, n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "words": "double(n_words)",
}


def _flags(characters: str) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[list(characters.encode())] = 1
    return out


_LEAD = (np.arange(256) & 0xC0 != 0x80).astype(np.int64) * W._IS_WORD
_PER_TEXT = {
    "word_chars": _LEAD,
    "n_symbols": _flags(SYMBOLS),
    "n_upper": _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_exclaims": _flags("!?"),
}


def repeated_words(words: np.ndarray, size: int = W.SHINGLE) -> int:
    """Words inside windows of `size` words that occur at least twice in the text."""
    if len(words) <= size:
        return 0
    _, place, times = np.unique(W.shingle_hashes(words, size), return_inverse=True, return_counts=True)
    again = (times > 1)[place]
    if not again.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(again)] += again
    change[size : size + len(again)] -= again
    return int(np.count_nonzero(np.cumsum(change)))


def _lines(data: np.ndarray) -> tuple[int, int]:
    """Lines with a word, and those among them equal to an earlier one."""
    seen, lines = set(), 0
    for line in data.tobytes().split(b"\n"):
        if line.strip(b" \t\n\v\f\r"):
            lines += 1
            seen.add(line)
    return lines, lines - len(seen)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = W.utf8(batch.column("text"))
        out = {name: np.zeros(batch.num_rows, np.int64) for name in _COUNTS}
        for first, last in W.groups(offsets):
            part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            for name, flags in _PER_TEXT.items():
                out[name][first:last] = np.diff(np.concatenate(([0], np.cumsum(flags[part])))[at])
        for k, words in W.texts_as_words(batch.column("text"), lower=False):
            out["n_words"][k], out["n_distinct"][k] = len(words), len(np.unique(words))
            out["n_repeat_words"][k] = repeated_words(words)
            out["n_lines"][k], out["n_dup_lines"][k] = _lines(data[offsets[k] : offsets[k + 1]])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(out[c]) for c in _COUNTS)], [*batch.schema.names, *_COUNTS]
        )


def measure(documents: DataFrame) -> DataFrame:
    """`documents` with counts of each text (_COUNTS) in place of any columns of these names.

    Null texts count as empty.
    """
    kept = documents.drop(*_COUNTS)
    added = StructType.fromDDL(", ".join(f"{c} long" for c in _COUNTS))
    return kept.mapInArrow(_measure, StructType(kept.schema.fields + added.fields))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.coalesce(F.expr(FEATURES[self.feature]), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Sequence[Condition], table: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int, cuts: int) -> Rule:
    """Conditions of best information gain until the rule covers bad rows alone."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (bad & inside).any() and (~bad & inside).any():
        before = np.log2((bad & inside).sum() / inside.sum())
        best, gain = None, 1e-9
        for name, values in table.items():
            own = values[inside]
            for threshold in np.unique(np.quantile(own, np.linspace(0, 1, cuts + 1), method="lower")):
                for above in (True, False):
                    hit = own > threshold if above else own <= threshold
                    p = int((bad[inside] & hit).sum())
                    if p and (g := p * (np.log2(p / hit.sum()) - before)) > gain:
                        best, gain = Condition(name, above, float(threshold)), g
        if best is None:
            break
        # Half-way to the next value seen, so that unseen documents near the edge fall on either side.
        later = table[best.feature][inside]
        later = later[later > best.threshold]
        middle = (best.threshold + float(later.min())) / 2 if len(later) else best.threshold
        best = Condition(best.feature, best.above, middle)
        rule = [c for c in rule if (c.feature, c.above) != (best.feature, best.above)] + [best]
        inside &= best.holds(table)
    return tuple(rule)


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The beginning of the rule with the best (bad - good) / covered on other rows; its precision."""
    best, worth, precision = rule, -2.0, 0.0
    for k in range(len(rule), 0, -1):
        hit = _covered(rule[:k], table, len(bad))
        if n := int(hit.sum()):
            p = int((bad & hit).sum())
            if (2 * p - n) / n >= worth:
                best, worth, precision = rule[:k], (2 * p - n) / n, p / n
    return best, precision


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, *, precision: float = 0.95, most_rules: int = 12,
    most_conditions: int = 4, cuts: int = 64, seed: int = 7,
) -> list[Rule]:
    """An ordered list of rules that reject bad rows; empty if no rule is precise enough."""
    rules: list[Rule] = []
    order = np.random.default_rng(seed).permutation(len(bad))
    table, bad = {k: v[order] for k, v in table.items()}, bad[order]
    while len(rules) < most_rules and bad.sum() >= 10:
        grow = np.arange(len(bad)) % 3 != 0
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], most_conditions, cuts)
        if not rule:
            break
        rule, right = _prune(rule, {k: v[~grow] for k, v in table.items()}, bad[~grow])
        hit = _covered(rule, table, len(bad))
        if right < precision or (bad & hit).sum() < precision * hit.sum():
            break
        rules.append(rule)
        table, bad = {k: v[~hit] for k, v in table.items()}, bad[~hit]
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """True for documents that no rule rejects: an ordered conditional expression."""
    out = None
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def train(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> list[Rule]:
    """Rules learned from `labels` (doc_id, quality: 0 is bad) of about `most` documents."""
    known = labels.where("quality is not null and doc_id is not null")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = totals.bounded_sample(known, "doc_id", most)
    columns = [F.coalesce(F.expr(e), F.lit(0.0)).alias(k) for k, e in FEATURES.items()]
    rows = measure(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = rows.dropDuplicates(["doc_id"]).select("doc_id", *columns, "quality").toPandas().sort_values("doc_id")
    return learn_rules({k: rows[k].to_numpy(float) for k in FEATURES}, rows["quality"].to_numpy() == 0)


def judge(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """`documents` with the counts of each text (see `measure`), base_failed and kept.

    base_failed: fewer than LEAST_WORDS words, or over MOST_REPEATED percent of them in repeated
    five-word windows; null and empty texts fail. kept: not base_failed and rejected by no rule.
    Without rules, as where nothing is labelled, only the base decides.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    )
    judged = measure(documents.drop("base_failed", "kept"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))

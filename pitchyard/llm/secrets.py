"""Find credentials in texts with one combined automaton for all rules.

All rules are compiled into a single deterministic automaton, so every text is
read once, byte by byte, whatever the number of rules.  It tells where matches
end; short automata of the single rules then find their exact spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.llm.automata import Automaton, compile_rules, mirrored, parse
from pitchyard.llm.tables import read_table
from pitchyard.llm.text_features import text_slices


@dataclass(frozen=True)
class Rule:
    """Spans of ``pattern`` are secrets if ``complete``, when given, matches the whole span too.

    A span runs on over what ``onward`` matches behind it.
    """

    kind: str
    pattern: str
    complete: str | None = None
    onward: str = ""


def _any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(_any_case(name) for name in ("password", "passwd", "secret", "token", "api_?key"))
_ASSIGNED = rf"""({_NAMES})["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]"""

#: A private key up to its closing line, with anything but another such line in between.
_CLOSED_KEY = r"([^\-]|\-{1,4}[^\-])*\-\-\-\-\-END [A-Z ]*PRIVATE KEY\-\-\-\-\-"
#: What may part the lines of a key: white space, quotes and the like, also escaped line ends.
_BREAK = r"([^A-Za-z0-9+/=\-]|\\[nr])"
#: A private key whose end is cut off: headers, long lines and perhaps a short one.
_OPEN_KEY = rf"({_BREAK}*[A-Z][A-Za-z\-]*: [^\x0A\\]*)*({_BREAK}*[A-Za-z0-9+/=]{{16,}})+({_BREAK}+[A-Za-z0-9+/=]+)?"

#: Assigned passwords and keys, cloud access key ids, long hexadecimal keys,
#: tokens whose public prefixes name their issuer or format, and private keys.
RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{12,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]\-[A-Za-z0-9\-]+", r"xox[abprs]\-[A-Za-z0-9\-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_\-]+", r"AIza[A-Za-z0-9_\-]{35}"),
    Rule("private_key", r"\-\-\-\-\-BEGIN [A-Z ]*PRIVATE KEY\-\-\-\-\-", onward=f"({_CLOSED_KEY}|{_OPEN_KEY})?"),
)

#: Lanes that are read side by side; fewer are not worth a vector operation.
_LANES, _FEW = 4096, 24


@dataclass(frozen=True)
class Scanner:
    """The combined automaton of all rules, and for each rule those that find and confirm its spans."""

    rules: tuple[Rule, ...]
    combined: Automaton
    forward: tuple[Automaton, ...]
    backward: tuple[Automaton, ...]
    complete: tuple[Automaton | None, ...]

    def ends(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted places just after a match of any rule, and the bits of the rules that match there.

        Texts are cut behind bytes that send every state to the start, which
        changes nothing, and the pieces are read side by side as lanes.
        """
        table, accepts = self.combined.table, self.combined.accepts
        resets = (table == 0).all(axis=0)
        safe = np.union1d(np.flatnonzero(resets[data]) + 1, offsets)
        wanted = np.arange(0, len(data), max(1, len(data) // _LANES))
        starts = np.union1d(safe[np.minimum(np.searchsorted(safe, wanted), len(safe) - 1)], offsets)
        starts = starts[starts < len(data)]
        lengths = np.diff(np.append(starts, len(data)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        flat, matching = table.ravel(), accepts != 0
        state, places, reached, step = np.zeros(len(starts), dtype=np.int32), [], [], 0
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1), "left")
        while step < len(active) and active[step] > _FEW:
            state = flat[(state[: active[step]] << 8) + data[starts[: active[step]] + step]]
            hits = np.flatnonzero(matching[state])
            if len(hits):
                places.append(starts[hits] + step + 1)
                reached.append(state[hits])
            step += 1
        rows, hot = table.tolist(), set(np.flatnonzero(matching).tolist())
        for lane in range(active[step] if step < len(active) else 0):
            now, ends, states = int(state[lane]), [], []
            for at, value in enumerate(data[starts[lane] + step : starts[lane] + lengths[lane]].tobytes(), int(starts[lane]) + step + 1):
                now = rows[now][value]
                if now in hot:
                    ends.append(at)
                    states.append(now)
            places.append(np.array(ends, dtype=np.int64))
            reached.append(np.array(states, dtype=np.int32))
        if not places:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        found = np.concatenate(places)
        order = np.argsort(found, kind="stable")
        return found[order], accepts[np.concatenate(reached)[order]]

    def spans(self, text: bytes, ends: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Start, rule number and end of each secret, by start, from all its match ends.

        Matches of one rule don't overlap: the next is the one that ends
        first, from its leftmost start to its furthest end.
        """
        found, text = [], memoryview(text)  # slices of a long text are not copied
        for number, complete in enumerate(self.complete):
            done = 0
            for end, rules in ends:
                if end <= done or not rules >> number & 1:
                    continue
                back = _furthest(self.backward[number], text[done:end][::-1])
                if back <= 0:
                    continue
                start = end - back
                done = start + _furthest(self.forward[number], text[start:])
                if complete is None or _furthest(complete, text[start:done]) == done - start:
                    found.append((start, number, done))
        return sorted(found)

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """The secrets of every text as kind, start and end in characters."""
        result = []
        for data, offsets in text_slices(texts):
            places, rules = self.ends(data, offsets)
            edges = np.searchsorted(places, offsets, "right")
            for i in range(len(offsets) - 1):
                if edges[i] == edges[i + 1]:
                    result.append([])
                    continue
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                own = slice(edges[i], edges[i + 1])
                found = self.spans(text, list(zip((places[own] - offsets[i]).tolist(), rules[own].tolist(), strict=True)))
                edge_bytes = sorted({edge for start, _, end in found for edge in (start, end)})
                steps = (len(text[last:edge].decode("utf-8", "replace")) for last, edge in pairwise([0, *edge_bytes]))
                at = dict(zip(edge_bytes, accumulate(steps), strict=True))
                result.append([{"kind": self.rules[rule].kind, "start": at[start], "end": at[end]} for start, rule, end in found])
        return result


def _furthest(automaton: Automaton, data: memoryview) -> int:
    """Length of the longest match at the start of ``data``, or -1."""
    state, best = 0, 0 if automaton.accepts[0] else -1
    table, accepts = automaton.table, automaton.accepts
    for length, value in enumerate(data, 1):
        state = table[state, value]
        if state == automaton.dead:
            break
        if accepts[state]:
            best = length
    return best


@lru_cache(maxsize=8)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The automata of ``rules``, compiled once for all texts."""
    trees = [parse(rule.pattern) for rule in rules]
    return Scanner(
        rules,
        compile_rules(trees, anywhere=True),
        tuple(compile_rules([("seq", [tree, parse(rule.onward)])], anywhere=False) for tree, rule in zip(trees, rules, strict=True)),
        tuple(compile_rules([mirrored(tree)], anywhere=False) for tree in trees),
        tuple(compile_rules([parse(rule.complete)], anywhere=False) if rule.complete else None for rule in rules),
    )


def secrets_in(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of ``text``: an array of kind, start and end (in characters, end exclusive), by start.

    Secrets that start together stand in the order of ``rules``.  Null and
    empty texts have none.
    """
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    compiled = scanner(rules)

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(compiled.scan(texts), pa.list_(kinds))

    return scan(text)


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``text`` with every secret replaced by its kind in brackets; overlapping ones by that of the first."""

    compiled = scanner(rules)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        clean = []
        for text, spans in zip(texts.to_pylist(), compiled.scan(texts), strict=True):
            parts, done = [], 0
            for span in spans:
                if span["start"] >= done:
                    parts += [text[done : span["start"]], f"[{span['kind']}]"]
                done = max(done, span["end"])
            clean.append("".join([*parts, text[done:]]) if spans else text)
        return pa.array(clean, pa.string())

    return redact(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace the secrets in the texts of ``docs``, and set ``n_chars`` to the new length where there is such a column."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document of ``folder``.

    ``base_sha256`` is a digest of the assigned, access key and hexadecimal
    spans, each written as kind:start:end; ``spans`` lists those of all rules.
    """
    base = ["assign", "access", "hex"]
    found = read_table(spark, folder, "documents").select("doc_id", secrets_in(F.col("text")).alias("secrets"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query of the trigrams
that every match must contain. Postings of these trigrams give the documents
worth searching by that rule; rules without such trigrams search all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import boxed, documents


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0  # whose length counts
    least: int = 1  # code points


# The kinds in their order; lengths that a greedy run implies stand in the pattern.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _runs(parsed) -> list[list[str]]:
    """The ways to match, each as the literal runs that it must contain, in order.

    A run that ends in "" was broken off: what follows needn't touch it.
    """
    ways = [[""]]
    for kind, value in parsed:
        if kind is op.LITERAL:
            more = [[chr(value).lower()]]
        elif kind is op.SUBPATTERN:
            more = _runs(value[3])
        elif kind is op.BRANCH:
            more = [way for branch in value[1] for way in _runs(branch)]
        elif kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT) and value[0]:
            more = [way + [""] for way in _runs(value[2])]
        else:
            more = [["", ""]]
        ways = [a[:-1] + [a[-1] + b[0]] + b[1:] for a, b in product(ways, more)]
    return ways


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams of which one must occur whole; None if a match needs no trigram."""
    sets = [{run[k : k + 3] for run in way for k in range(len(run) - 2)} for way in _runs(regex_parser.parse(pattern))]
    return sets if all(sets) else None


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per doc_id, the kinds of indexed rules whose trigram query its texts fulfil."""
    queries = [(rule.kind, n, wanted) for rule in rules for n, wanted in enumerate(trigram_query(rule.pattern) or [])]
    trigrams = sorted(set().union(*[wanted for *_, wanted in queries]))
    present = F.array_compact(F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = docs.select("doc_id", F.lower("text").alias("lower")).select("doc_id", F.explode(present).alias("trigram"))
    clauses = F.create_map(
        *[x for t in trigrams for x in (F.lit(t), F.array(*[F.lit(f"{kind}/{n}") for kind, n, wanted in queries if t in wanted]))]
    )
    sizes = F.create_map(*[x for kind, n, wanted in queries for x in (F.lit(f"{kind}/{n}"), F.lit(len(wanted)))])
    hits = postings.distinct().select("doc_id", F.explode(clauses[F.col("trigram")]).alias("clause"))
    whole = hits.groupBy("doc_id", "clause").agg(F.count("*").alias("n")).where(F.col("n") == sizes[F.col("clause")])
    return whole.groupBy("doc_id").agg(F.collect_set(F.substring_index("clause", "/", 1)).alias("kinds"))


def _spans(rule: Rule) -> Column:
    """The leftmost non-overlapping matches in ``text`` that are long enough: kind, start, end in code points."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern, -1), lambda t: F.length(t))
    matches = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda t: F.length(t))
    counted = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda t: F.length(t))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int>>").alias("found"))

    def add(s, m):
        start, end = s["at"] + m["gap"], s["at"] + m["gap"] + m["size"]
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["counted"] >= rule.least, F.array_append(s["found"], span)).otherwise(s["found"]).alias("found"))

    steps = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("size"), counted.alias("counted"))
    steps = steps.cast("array<struct<gap:int,size:int,counted:int>>")
    return F.aggregate(steps, state, add, lambda s: s["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its text and its spans of secrets.

    ``spans`` is an array of (kind, start, end) by start, then by the order of
    the rules; ends are exclusive and spans of different kinds may overlap. A
    null text counts as empty.
    """
    indexed = [rule.kind for rule in rules if trigram_query(rule.pattern) is not None]
    rows = boxed(docs, id=F.col("doc_id"), text=F.coalesce("text", F.lit("")))
    hits = candidates(docs, rules).select(F.col("doc_id").alias("hit_id"), "kinds")
    joined = rows.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    found = [
        F.when(F.array_contains("kinds", rule.kind), _spans(rule)).otherwise(none) if rule.kind in indexed else _spans(rule)
        for rule in rules
    ]
    order = F.create_map(*[x for k, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(k))])
    ranked = F.transform(F.concat(*[F.coalesce(f, none) for f in found]), lambda s: F.struct(s["start"], order[s["kind"]].alias("o"), s["end"], s["kind"]))
    spans = F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return joined.select("row", "text", spans.alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[SECRET]``; n_chars follows the new text.

    Overlapping secrets are replaced together. A text without secrets, and every
    other column, stays as it was.
    """
    found = find_secrets(docs)
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(s, span):
        before = F.substring(F.col("text"), s["at"] + 1, span["start"] - s["at"])
        fresh = F.concat(s["out"], before, F.lit("[SECRET]"))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(span["start"] >= s["at"], fresh).otherwise(s["out"]).alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    clean = found.withColumn("clean", F.when(F.size("spans") > 0, F.aggregate("spans", state, cut, rest)))
    own = {"text": F.coalesce("clean", "row.text"), "n_chars": F.when(F.col("clean").isNotNull(), F.length("clean")).otherwise(F.col("row.n_chars") if "n_chars" in docs.columns else F.lit(None))}
    types = dict(docs.dtypes)
    return clean.select(*[(own[c].cast(types[c]) if c in own else F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many assigned, access-key and hex secrets it has, and where all secrets lie."""
    base = ("assign", "access", "hex")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of(*base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )

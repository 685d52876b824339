"""Personal data in texts: email and IP addresses, payment cards, phone numbers.

Strict patterns find what is certain. Wide patterns then propose more spans, each for
every kind that it might be, and boosted trees score them by the form of the number or
address and by the words next to it. The trees learn from the certain spans, without
the signs that the strict patterns insist on, and so also know a phone number that
lacks its ``+``. Their wrong examples are proposals that fail a check of their kind.
Those that only lack the strict sign may be right, so nothing is learnt from them. A
kind's threshold is the lowest at which texts left out of the fit show almost no
wrong span.

All of it is column expressions within a document's row: nothing is shuffled but how
often each example of the fit occurs, and no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportcut.llm.frames import keeping_columns, without
from reportcut.session import reliable_checkpoint

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Share of a kind's added spans that must be right in the texts left out of the fit.
PRECISION = 0.99
_LEAST_EXAMPLES = 20
_BLOCK = 64

# Each may start only where a run of its first signs does, or where the last match
# ended. That finds the same spans as a search from every sign, but in linear time.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_WIDE_ADDRESS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++"
)
_WIDE_NUMBER = r"(?<![\p{L}\p{N}])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![\p{L}\p{N}])"
_CONTEXT = 24
_HINTS = {
    "email": "(?i)mail|contact|write",
    "ip": r"(?i)\bip\b|host|server|address",
    "card": "(?i)card|visa|credit|pay",
    "phone": "(?i)phone|tel|call|fax|mobile",
}
#: Other ways to write the signs of an address.
_SPELT = {
    "email": ((r" ?(?:@|[\[(]at[\])]) ?", "@"), (r" ?[\[(]dot[\])] ?| \. ", ".")),
    "ip": ((r" \. ", "."),),
}
#: Dates, spans of years and decimal fractions.
_NO_PHONE = (
    r"^(?:(?:1[0-9]|20)[0-9]{2}([-. ])[01]?[0-9]\1[0-3]?[0-9](?:[^0-9].*)?|[0-3]?[0-9]([-. ])[0-3]?[0-9]\2(?:1[0-9]|20)[0-9]{2}"
    r"|(?:1[0-9]|20)[0-9]{2} ?- ?(?:1[0-9]|20)[0-9]{2}|[0-9]+\.[0-9]+)$"
)
#: What stands before numbers that count, price or name a thing.
_OTHER_USE = (
    r"(?i)(?:[#_$€£]|\b(?:order|invoice|lot|item|part|serial|version|build|batch|ticket|case|article|isbn|issn|id|sku|ref|reference"
    r"|bestellung|rechnung|artikel|commande|facture|pedido|factura)[ .:]*(?:no|nr|number|id)?[ .:#]*)$"
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """For each number the sum up to it. Sums of whole blocks come first, so that a number
    adds up its own block only, and no array is built element by element."""

    def total(values: Column, start: Column | int, size: Column | int) -> Column:
        return F.aggregate(F.slice(values, start, size), F.lit(0), lambda a, b: a + b)

    def add(numbers: Column) -> Column:
        block = lambda i: F.floor(i / _BLOCK).cast("int")
        totals = F.transform(F.sequence(F.lit(0), block(F.size(numbers))), lambda b: total(numbers, b * _BLOCK + 1, _BLOCK))
        before = _with(totals, lambda totals: F.transform(totals, lambda _, b: total(totals, 1, b)))
        return _with(before, lambda before: F.transform(numbers, lambda _, i: F.get(before, block(i)) + total(numbers, block(i) * _BLOCK + 1, i % _BLOCK + 1)))

    return _with(numbers, add)


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places, end exclusive, and the text beside them."""

    def part(between: Column) -> Callable[[Column, Column], Column]:
        return lambda match, i: F.struct(
            match.alias("match"),
            F.length(F.get(between, i)).alias("gap"),
            F.right(F.get(between, i), F.lit(_CONTEXT)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(_CONTEXT)).alias("after"),
        )

    def span(ends: Column) -> Callable[[Column, Column], Column]:
        return lambda x, i: F.struct(
            (F.get(ends, i) - F.length(x["match"])).alias("start"), F.get(ends, i).alias("end"), x["match"], x["before"], x["after"]
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = _with(F.split(text, pattern, -1), lambda between: F.transform(found, part(between)))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda x: x["gap"] + F.length(x["match"]))
        return _with(_running_sums(lengths), lambda ends: F.transform(parts, span(ends)))

    return _with(parts, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers, for up to 19 digits."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(1, 19), total % 10 == 0).otherwise(False)


def _small_parts(value: Column) -> Column:
    """Whether all numbers between points are at most 255."""
    significant = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(
        F.split(value, r"\."),
        lambda p: (F.length(significant(p)) <= 3) & (F.coalesce(F.substring(significant(p), 1, 3).try_cast("int"), F.lit(0)) <= 255),
    )


_VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: F.lit(True),
    "ip": _small_parts,
    "card": lambda match: F.length(_digits(match)).between(16, 19) & _luhn(_digits(match)),
    "phone": lambda match: F.length(_digits(match)).between(8, 15),
}


def _span(kind: str, x: Column) -> Column:
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))


_NO_SPANS = "array<struct<kind:int,start:int,end:int>>"


def certain_spans(text: Column) -> Column:
    """Spans of the strict patterns that pass their kind's check, by kind and place."""
    may_have = {"email": text.contains("@"), "phone": text.contains("+")}

    def of(kind: str) -> Column:
        valid = F.filter(_matches(text, _STRICT[kind]), lambda x: _VALID[kind](x["match"]))
        spans = F.transform(valid, lambda x: _span(kind, x))
        return F.when(may_have.get(kind, text.rlike("[0-9]")), spans).otherwise(F.array().cast(_NO_SPANS))

    return F.concat(*map(of, KINDS))


def _plain(kind: str, match: Column) -> Column:
    """The match with usual signs, and without a number's leading ``+``."""
    for pattern, sign in _SPELT.get(kind, ()):
        match = F.regexp_replace(match, pattern, sign)
    return F.regexp_replace(match, r"^\+", "")


def _fails(kind: str, x: Column) -> Column:
    """Whether a proposed span can't be of its kind, by its parts, digits or context."""
    plain = _plain(kind, x["match"])
    if kind == "email":
        return ~plain.rlike(r"^[^ ]+\.[A-Za-z]{2,}$")
    other = {"ip": ~plain.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "phone": plain.rlike(_NO_PHONE)}
    return ~_VALID[kind](plain) | other.get(kind, F.lit(False)) | x["before"].rlike(_OTHER_USE)


def _features(kind: str, x: Column) -> Column:
    """Form and context of a proposed span, the same with and without the strict signs."""
    body = _plain(kind, x["match"])
    groups = F.filter(F.split(body, "[^0-9]+"), lambda g: g != "")
    count = lambda sign: F.length(body) - F.length(F.replace(body, F.lit(sign), F.lit("")))
    sizes = F.transform(groups, lambda g: F.length(g))
    beside = F.concat(x["before"], F.lit(" "), x["after"])
    return F.array(*[
        F.coalesce(value.cast("double"), F.lit(0.0))
        for value in (
            *[F.lit(kind == k) for k in KINDS],
            F.length(body),
            F.length(_digits(body)),
            F.size(groups),
            F.array_max(sizes),
            F.array_min(sizes),
            *[count(sign) for sign in " .-("],
            _luhn(_digits(body)),
            _small_parts(body),
            x["before"].rlike(r"[=/#\"'_]$"),
            beside.rlike(_HINTS[kind]),
        )
    ])


def proposed_spans(text: Column) -> Column:
    """Spans of the wide patterns with features, once for each kind they may be, and
    whether they fail that kind's checks."""
    none = F.array().cast("array<struct<span:struct<kind:int,start:int,end:int>,fails:boolean,features:array<double>>>")

    def of(kind: str, pattern: str, possible: Column) -> Column:
        parts = lambda x: F.struct(_span(kind, x).alias("span"), _fails(kind, x).alias("fails"), _features(kind, x).alias("features"))
        return F.when(possible, F.transform(_matches(text, pattern), parts)).otherwise(none)

    address = of("email", _WIDE_ADDRESS, text.contains("@") | text.rlike(r"[\[(]at[\])]"))
    return F.concat(address, *[of(kind, _WIDE_NUMBER, text.rlike("[0-9]")) for kind in KINDS[1:]])


class Trees(NamedTuple):
    """Boosted trees as nested tuples ``(feature, threshold, low, high)`` with numbers
    as leaves, and the least score at which a span of each kind is taken."""

    trees: list[tuple]
    thresholds: dict[str, float]


def _tree(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _score(trees: list[tuple], features: Column) -> Column:
    def walk(node) -> Column:
        if not isinstance(node, tuple):
            return F.lit(node)
        feature, threshold, low, high = node
        return F.when(F.get(features, F.lit(feature)) <= threshold, walk(low)).otherwise(walk(high))

    return reduce(lambda a, b: a + b, [walk(tree) * weight for weight, tree in trees])


def fit(docs: DataFrame, precision: float = PRECISION) -> Trees:
    """Learn to tell spans by form and context from all of the documents.

    Proposals that are certain spans of their kind are right. Wrong are others that fail
    a check or are certain spans of another kind. The rest lack no more than a strict
    sign and count neither in the fit nor for the thresholds. One half of the texts fits
    the trees, the other sets the thresholds. Examples with the same features are one row
    with their number as its weight. With too few examples of either sort, and for a kind
    without any right one, no span is added to the certain ones.
    """
    span = F.col("x.span")
    own = _overlaps_any(F.col("certain"), span, lambda s: s["kind"] == span["kind"])
    examples = docs.select(F.coalesce("text", F.lit("")).alias("text")).where(F.col("text").rlike("[0-9@]")).select(
        F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2)).alias("half"),
        _with(certain_spans(F.col("text")), _in_blocks).alias("certain"),
        proposed_spans(F.col("text")).alias("proposed"),
    ).select("half", "certain", F.explode("proposed").alias("x")).select(
        "half",
        F.col("x.span.kind").alias("kind"),
        F.col("x.features").alias("features"),
        F.when(own, 1.0).when(F.col("x.fails") | _overlaps_any(F.col("certain"), span), 0.0).alias("label"),
    ).where("label is not null")
    examples = reliable_checkpoint(examples.groupBy("half", "kind", "features", "label").agg(F.count(F.lit(1)).cast("double").alias("n")))
    known = examples.where("half = 0")
    sizes = {row["label"]: row["n"] for row in known.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < _LEAST_EXAMPLES:
        return Trees([], {})
    model = GBTClassifier(maxDepth=4, maxIter=8, seed=1, weightCol="n").fit(known.select(array_to_vector("features").alias("features"), "label", "n"))
    trees = [(weight, _tree(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]
    scored = examples.where("half = 1").select("kind", "label", "n", F.round(_score(trees, F.col("features")), 3).alias("score"))
    thresholds: dict[str, float] = {}
    by_score = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy("kind", F.desc("score"))
    right, n = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0)
    for row in by_score.collect():
        kind = KINDS[row["kind"]]
        right[kind] += row["right"]
        n[kind] += row["n"]
        if right[kind] >= max(precision * n[kind], _LEAST_EXAMPLES / 4) and row["score"] > 0:
            thresholds[kind] = row["score"] - 0.0005
    return Trees(trees, thresholds)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (a["end"] > b["start"])


def _in_blocks(spans: Column) -> Column:
    """Runs of spans, each with the place that it takes up."""
    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(spans) / _BLOCK).cast("int")), lambda b: F.slice(spans, b * _BLOCK + 1, _BLOCK))
    ends = lambda run: F.array_max(F.transform(run, lambda s: s["end"]))
    starts = lambda run: F.array_min(F.transform(run, lambda s: s["start"]))
    return F.transform(runs, lambda run: F.struct(starts(run).alias("start"), ends(run).alias("end"), run.alias("spans")))


def _overlaps_any(blocks: Column, span: Column, wanted: Callable[[Column], Column] = lambda s: F.lit(True)) -> Column:
    """Whether a span overlaps a wanted one of those in ``blocks``; most blocks needn't be searched."""
    inside = lambda b: F.exists(b["spans"], lambda s: wanted(s) & _overlap(s, span))
    return F.exists(blocks, lambda b: F.coalesce(_overlap(b, span), F.lit(False)) & inside(b))


def personal_spans(docs: DataFrame, model: Trees) -> DataFrame:
    """Append ``certain_spans`` and ``personal_spans``: the certain ones and those that
    the trees add beside them, as ``(kind, start, end)`` by kind and place.

    Places count code points. Null and empty texts have no spans. Columns with these
    names are replaced, all others stay.
    """
    docs = without(docs, ["certain_spans", "personal_spans"])
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumn("certain_spans", certain_spans(text))
    if not model.thresholds:
        return docs.withColumn("personal_spans", F.col("certain_spans"))
    least = F.create_map(*[F.lit(x) for kind, t in model.thresholds.items() for x in (KINDS.index(kind), t)])
    likely = lambda x: F.coalesce(_score(model.trees, x["features"]) >= F.try_element_at(least, x["span"]["kind"]), F.lit(False))
    added = _with(
        _in_blocks(F.col("certain_spans")),
        lambda blocks: F.filter(proposed_spans(text), lambda x: ~x["fails"] & ~_overlaps_any(blocks, x["span"]) & likely(x)),
    )
    return docs.withColumn("personal_spans", F.array_sort(F.concat("certain_spans", F.transform(added, lambda x: x["span"]))))


def _listed(spans: str) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: certain spans of each kind, a digest of these, and all spans."""
    found = personal_spans(docs.select("doc_id", "text"), fit(docs))
    kinds = F.transform("certain_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("certain_spans").cast("binary"), 256).alias("base_sha256"), _listed("personal_spans").alias("spans")
    )


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind, as in ``[EMAIL]``; spans that
    overlap are replaced together. ``n_chars`` follows the text where it exists, and all
    other columns stay as they are."""
    model = fit(docs)
    return keeping_columns(docs, ["certain_spans", "personal_spans", "_spans"], lambda own: _redact(own, model))


def _redact(docs: DataFrame, model: Trees) -> DataFrame:
    found = personal_spans(docs, model)

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(
            (F.size(done) > 0) & (F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) > s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(s)))

    by_place = F.array_sort(F.transform("personal_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.withColumn("_spans", F.aggregate(by_place, F.array().cast("array<struct<start:int,end:int,kind:int>>"), merge))
    tags = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    text = F.col("text")

    def piece(s: Column, i: Column) -> Column:
        begin = F.when(i > 0, F.get("_spans", i - 1)["end"]).otherwise(0)
        return F.concat(F.substring(text, begin + 1, s["start"] - begin), F.get(tags, s["kind"]))

    rest = F.substring(text, F.element_at("_spans", -1)["end"] + 1, F.length(text))
    new = F.when(F.size("_spans") > 0, F.concat(F.array_join(F.transform("_spans", piece), ""), rest)).otherwise(text)
    out = found.withColumn("text", new)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out

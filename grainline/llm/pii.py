"""Finding personal data: strict formats, and boosted trees for everything close to them.

Generous patterns propose spans, which may overlap. A proposal that meets a strict format
(a full e-mail address, an IP address, a card number with a valid check digit, an
international phone number) always counts. Those proposals and the ones that fail
their format are labelled examples for boosted trees over the shape of a span and the
words before it, and so are the valid ones written in other ways: phone numbers without their
country, addresses with "at" and "dot". The trees then judge the proposals that no strict format
covers, such as local phone numbers and disguised addresses. The trees become one column
expression, so scoring needs no further pass over the spans.
"""

from __future__ import annotations

from math import isqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.spans import listed, match_spans, overlaps
from grainline.llm.words import keeps_columns, let, table
from grainline.session import materialized

#: Strict kinds in order. Runs that another match cannot start inside are taken whole.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Further proposals, which only the trees can accept.
LOOSE = {
    "email": rf"(?<!{LOCAL}){LOCAL}++(?:\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:\x20?[\[(]?(?:dot|\.)[\])]?\x20?[A-Za-z0-9-]++)++"
    r"|\x20(?:at|AT)\x20[A-Za-z0-9-]++(?:\x20(?:dot|DOT)\x20[A-Za-z0-9-]++)++)",
    "phone": r"(?<![0-9+.,/-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9]|[.,/-][0-9])",
}
KINDS = tuple(PATTERNS)
CONTEXT = 24
CUES = r"(?i)(mail|contact|write|reach|call|phone|tel|mobile|fax|card|visa|server|host|address|from)\P{L}*$"
#: The share of true spans that a threshold must reach.
PRECISION = 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the last digit is the right check digit for the others."""

    def part(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, -i, F.lit(1))) - 48
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(i % 2 == 0, doubled).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def strictly_valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(13, 19), luhn_valid(_digits(match))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _proposed(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    """Spans of all kinds: array<struct<kind_no, start, end, kind, match, before, valid>>."""

    def of_kind(kind: str, pattern: str) -> Column:
        return F.transform(
            match_spans(text, pattern, CONTEXT),
            lambda s: F.struct(
                F.lit(KINDS.index(kind)).alias("kind_no"), s["start"].alias("start"), s["end"].alias("end"),
                F.lit(kind).alias("kind"), s["match"].alias("match"), s["before"].alias("before"),
                (strictly_valid(kind, s["match"]) if strict else F.lit(False)).alias("valid"),
            ),
        )

    return F.concat(*[of_kind(*x) for x in patterns.items()])


def features(span: Column) -> list[Column]:
    """Shape and context of a span, as numbers."""
    match = span["match"]
    groups = F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")
    sizes = [
        F.length(match),
        F.length(_digits(match)),
        F.size(groups),
        F.coalesce(F.array_max(F.transform(groups, lambda g: F.length(g))), F.lit(0)),
        F.regexp_count(match, F.lit("[A-Za-z]")),
        F.regexp_count(match, F.lit(r"[().]")),
    ]
    return [x.cast("double") for x in [*sizes, match.rlike(r"@|\((at|AT)\)|\[(at|AT)\]|\x20(at|AT)\x20"), span["before"].rlike(CUES)]]


def rewritten(span: Column) -> Column:
    """A valid span in the forms that no strict format covers, as labelled examples: an array of spans."""
    digits = F.right(_digits(span["match"]), F.lit(10))

    def cut(*sizes: int) -> list[Column]:
        ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
        return [F.substring(digits, F.lit(end - size + 1), F.lit(size)) for size, end in zip(sizes, ends)]

    area, first, last = cut(3, 3, 4)
    phones = [
        F.concat_ws("-", area, first, last), F.concat_ws(".", area, first, last), F.concat_ws(" ", *cut(2, 2, 2, 2, 2)),
        F.concat(F.lit("("), area, F.lit(") "), first, F.lit("-"), last), F.concat(F.lit("0"), area, F.lit(" "), first, last),
        F.concat(F.lit("0"), area, F.lit("/"), first, last), F.concat_ws("-", first, last),
    ]
    address = F.replace(F.replace(span["match"], F.lit("."), F.lit(" dot ")), F.lit("@"), F.lit(" at "))
    forms = F.when(span["kind"] == "phone", F.array(*phones)).when(span["kind"] == "email", F.array(address))
    return F.transform(F.when(span["valid"], forms), lambda m: span.withField("match", m))


def _tree(node, inputs: list[Column]) -> Column:
    """One fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    below = inputs[split.featureIndex()] <= split.threshold()
    return F.when(below, _tree(node.leftChild(), inputs)).otherwise(_tree(node.rightChild(), inputs))


def _score(model: GBTClassificationModel, inputs: list[Column]) -> Column:
    total = F.lit(0.0)
    for weight, tree in zip(model.treeWeights, model._java_obj.trees()):
        total = total + weight * _tree(tree.rootNode(), inputs)
    return 1 / (1 + F.exp(-2 * total))


def fit_trees(labelled: DataFrame, rounds: int = 8, depth: int = 3) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees from all rows (span), with the score from which on spans are accepted.

    Spans with the same features and label become one row that weighs as much as they do
    together, so the trees see every span while the rows they pass over stay few.

    Half of the labelled spans train the trees. The other half sets the threshold: the
    lowest score above which at least 95 % of the spans are valid. None without
    examples of both kinds.
    """
    shapes = (
        labelled.select(
            F.array(*features(F.col("span"))).alias("shape"),
            F.col("span.valid").cast("double").alias("label"),
            F.pmod(F.xxhash64("span.match", "span.before"), F.lit(2)).alias("half"),
        )
        .groupBy("shape", "label", "half")
        .agg(F.count("*").cast("double").alias("weight"))
        .sortWithinPartitions("shape", "label", "half")
    )
    rows = materialized(shapes, "pii-shapes").withColumn("features", array_to_vector("shape"))
    train = rows.where("half = 0")
    size, labels = train.agg(F.count("*"), F.count_distinct("label")).first()
    if labels < 2:
        return None
    # Split points come from all rows only while these are no more than the square of the bins (or 10,000).
    bins = max(32, isqrt(size) + 1)
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, maxBins=bins, weightCol="weight", seed=7).fit(train)
    scored = model.transform(rows.where("half = 1")).select(
        "label", "weight", F.floor(vector_to_array("probability")[1] * 100).alias("score")
    )
    valid = total = 0
    threshold = 1.01
    by_score = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("valid"), F.sum("weight").alias("n"))
    for row in by_score.orderBy(F.desc("score")).collect():  # At most 101 rows.
        valid, total = valid + row["valid"], total + row["n"]
        if valid >= PRECISION * total:
            threshold = row["score"] / 100
    return model, threshold


@keeps_columns("doc_id", "text")
def personal_spans(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``found``: spans struct<kind_no, start, end, kind, match, before, valid>.

    ``valid`` marks those that meet a strict format; the trees, fitted on all
    labelled spans, added the others where they overlap none of them. Missing and
    empty texts have none, repeated rows are judged alike, and all other columns stay, except one
    named like the new column.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in docs.columns if c not in ("text", "found", "loose")]
    proposals = materialized(
        docs.select(*kept, _proposed(text, PATTERNS, True).alias("found"), _proposed(text, LOOSE, False).alias("loose")),
        "pii-proposals",
    )
    spans = proposals.select(F.explode("found").alias("span"))
    spans = spans.unionByName(spans.select(F.explode(rewritten(F.col("span"))).alias("span")))
    fitted = fit_trees(spans)
    strict = F.sort_array(F.filter("found", lambda s: s["valid"]))
    if fitted is None:
        return proposals.select(*kept, strict.alias("found"))
    model, threshold = fitted

    def accepted(known: Column) -> Column:
        free = F.filter("loose", lambda s: ~overlaps(s, known))
        return F.sort_array(F.concat(known, F.filter(free, lambda s: _accept(model, threshold, s))))

    return proposals.select(*kept, let(strict, accepted).alias("found"))


def _accept(model: GBTClassificationModel, threshold: float, span: Column) -> Column:
    return let(F.array(*features(span)), lambda x: _score(model, [x[i] for i in range(8)]) >= threshold)


def redacted(docs: DataFrame) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind, such as ``<email>``.

    The other columns stay as they came. Overlapping spans become one, named after the first.
    """
    names = docs.columns
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), F.col("text"))
    spans = personal_spans(held.withColumn("whole", F.col("text")))
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(F.col("whole"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate(
        ordered, start, add,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("whole"), s["at"] + 1, F.length("whole"))),
    )
    text = F.when(F.size("found") > 0, text).otherwise(F.col("whole"))
    return spans.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in names])


def document_pii(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by strict kind, a digest of those, and all places."""
    found = personal_spans(table(spark, tables, "documents").select("doc_id", "text"))
    strict = F.filter("found", lambda s: s["valid"])
    return found.select(
        "doc_id",
        *[F.size(F.filter(strict, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )

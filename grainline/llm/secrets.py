"""Finding secrets: credential patterns, and character models for those without one.

Keys and passwords next to a telling name, access key ids and long hexadecimal strings
are found by pattern. Other secrets look like random characters. Two first-order Markov
models, one of random strings and one of ordinary identifiers, say how much likelier a token is as
the former. Random strings of all usual alphabets are drawn; identifiers are put together from the words
of the corpus in all usual ways. Samples held back from the models set the threshold.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.spans import listed, match_spans, overlaps
from grainline.llm.words import keeps_columns, let, table
from grainline.session import materialized

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGNED = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
MIN_VALUE = 6
#: Tokens that the character models judge.
TOKEN = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_=-]{16,}(?![\p{L}\p{N}+/_=-])"
KINDS = ("assign", "access", "hex", "random")
#: Random strings, and identifiers, that the models learn from; texts that give the identifiers their words.
SAMPLES, TEXTS = 20_000, 500
#: Share of ordinary identifiers held back that may score above the threshold.
FALSE_ALARMS = 0.001
#: Printable ASCII, the alphabet of the character models.
FIRST, CHARACTERS = 33, 94


def known_secrets(text: Column) -> Column:
    """Secrets found by pattern: array<struct<start, kind_no, end, kind, match>> by start, then kind."""

    def of_kind(kind: str, pattern: str, min_value: int = 0) -> Column:
        found = match_spans(text, pattern)
        if min_value:
            found = F.filter(found, lambda s: F.length(F.regexp_extract(s["match"], pattern, 1)) >= min_value)
        return F.transform(
            found,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"),
                F.lit(kind).alias("kind"), s["match"].alias("match"),
            ),
        )

    return F.sort_array(
        F.concat(of_kind("assign", ASSIGNED, MIN_VALUE), of_kind("access", ACCESS_KEY), of_kind("hex", HEX))
    )


def _pairs(token: Column) -> Column:
    """Each pair of neighbouring characters as a number."""

    def code(i: Column) -> Column:
        return F.ascii(F.substring(token, i, F.lit(1))) - FIRST

    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: code(i) * CHARACTERS + code(i + 1))


def random_strings(spark: SparkSession, n: int = SAMPLES) -> DataFrame:
    """Random strings of 16 to 43 characters: Base64, its form for URLs, letters and digits of both cases or
    one, and hexadecimal."""
    bits = F.sha2(F.concat(F.lit("random"), F.col("id").cast("string")).cast("binary"), 256)
    base64 = F.rtrim(F.base64(F.unhex(bits)), F.lit("="))
    plain = F.translate(base64, "+/", "aZ")
    forms = F.array(base64, F.translate(base64, "+/", "-_"), plain, F.upper(plain), F.lower(plain), bits)
    chosen = F.get(forms, (F.col("id") % 6).cast("int"))
    return spark.range(n).select(F.substring(chosen, F.lit(1), (16 + F.col("id") % 28).cast("int")).alias("t"), F.col("id").alias("at"))


def identifiers(docs: DataFrame, n: int = SAMPLES, texts: int = TEXTS) -> DataFrame:
    """Identifiers, paths, numbers and ruled lines of 16 characters and more, put together from neighbouring words
    of at most ``texts`` texts."""
    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    # Only hashes are ranked, so the task that ranks them reads no texts.
    least = hashed.select("hash").distinct().orderBy("hash").limit(texts)
    some = hashed.join(F.broadcast(least), "hash").dropDuplicates(["hash"]).select("text")
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,12}"), F.lit(0))

    def form(i: Column, words: Column) -> Column:
        part = F.slice(words, i, 3 + i % 3)
        titled = F.transform(part, lambda w: F.initcap(w))
        number = F.abs(F.xxhash64(i, F.get(part, F.lit(0)))).cast("string")
        forms = [
            F.array_join(part, "_"), F.array_join(part, "-"), F.array_join(part, "/"), F.array_join(titled, ""),
            F.upper(F.array_join(part, "_")), F.concat(F.array_join(part, "-"), F.lit("-"), F.substring(number, 1, 4)), number,
            F.concat(F.lit("20"), F.substring(number, 1, 2), F.lit("-0"), F.substring(number, 3, 1), F.lit("-1"), F.substring(number, 4, 1), F.lit("_"), F.array_join(part, "")),
            F.repeat(F.substring(F.lit("-=_+/"), i % 5 + 1, F.lit(1)), F.lit(24)),
        ]
        return F.get(F.array(*forms), F.pmod(F.xxhash64(F.get(part, F.lit(0)), i), F.lit(len(forms))).cast("int"))

    made = let(words, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda i: form(i, w)))
    long_enough = some.select(F.posexplode(made).alias("at", "t")).where(F.length("t") >= 16)
    return long_enough.orderBy(F.xxhash64("t", "at"), "t").limit(n)


def _score(token: Column, ratios: Column) -> Column:
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def fit_characters(docs: DataFrame) -> tuple[Column, float] | None:
    """How much each character pair speaks for a random string (log-likelihood ratios), and the score
    from which on a token counts as one. None if the texts hold no words to learn from.

    Half of the samples train the models. The other half sets the threshold, above which at most one
    in a thousand identifiers scores. Only counts per pair leave the executors.
    """
    samples = random_strings(docs.sparkSession).withColumn("y", F.lit(1)).unionByName(identifiers(docs).withColumn("y", F.lit(0)))
    samples = materialized(samples.withColumn("half", F.pmod(F.xxhash64("at", "t"), F.lit(2))), "character-samples")
    counts = [[1.0] * CHARACTERS**2 for _ in range(2)]
    pairs = samples.where("half = 0").select("y", F.explode(_pairs(F.col("t"))).alias("pair")).groupBy("y", "pair").count()
    for y, pair, n in pairs.collect():  # At most two rows per pair of the alphabet.
        counts[y][pair] += n
    if sum(counts[0]) == CHARACTERS**2:
        return None
    logs = []
    for side in counts:
        rows = [sum(side[i : i + CHARACTERS]) for i in range(0, CHARACTERS**2, CHARACTERS)]
        logs.append([log(n / rows[i // CHARACTERS]) for i, n in enumerate(side)])
    ratios = F.split(F.lit(",".join(f"{a - b:.4f}" for a, b in zip(logs[1], logs[0]))), ",").cast("array<double>")
    ordinary = samples.where("half = 1 and y = 0").select(_score(F.col("t"), ratios).alias("score"))
    return ratios, max(0.0, ordinary.agg(F.percentile("score", F.lit(1 - FALSE_ALARMS))).first()[0] or 0.0)


@keeps_columns("doc_id", "text")
def secret_spans(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``secrets``: array<struct<start, kind_no, end, kind, match>>.

    Tokens outside the known secrets are added as kind ``random`` where the character models take
    them for random strings. Missing and empty texts have no secrets, repeated rows are judged alike, and
    all other columns stay, except one named like the new column.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in docs.columns if c != "text"]
    found = docs.select(*kept, known_secrets(text).alias("secrets"), match_spans(text, TOKEN).alias("tokens"))
    fitted = fit_characters(docs)
    if fitted is None:
        return found.drop("tokens")
    ratios, threshold = fitted
    added = F.transform(
        F.filter("tokens", lambda t: ~overlaps(t, F.col("secrets")) & (_score(t["match"], ratios) > threshold)),
        lambda t: F.struct(
            t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind_no"), t["end"].alias("end"),
            F.lit("random").alias("kind"), t["match"].alias("match"),
        ),
    )
    # Written, or the patterns would be matched again for every use of what they found.
    found = materialized(found, "secret-candidates")
    return found.select(*kept, F.sort_array(F.concat("secrets", added)).alias("secrets"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those found by pattern, and all places."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return secret_spans(docs).select(
        "doc_id",
        *[
            F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS[:3]
        ],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with a check of the number find the usual forms. Generous patterns propose
further, overlapping spans; gradient-boosted trees judge those by their form and context,
and a threshold set on rows kept from the training decides. Everything runs as DataFrame
expressions and Spark ML; only texts that can hold personal data are searched."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table, stored

KINDS = ("email", "ip", "card", "phone")

# Possessive repetition keeps the search linear. A local part or number that fails at its
# first character fails at all others, so a search starts only there or where the last match ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENEROUS = {
    "email": r"(?:\G|(?<![^\s@]))[^\s@]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[^\s@]{2,255}+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}+",
    "card": r"(?<![0-9])[0-9](?:[ ._-]?[0-9]){11,22}+",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,16}+",
}
FEATURES = ("kind_no", "n_chars", "n_digits", "n_letters", "n_marks", "n_groups", "last_group", "luhn", "octets",
            "joined_before", "joined_after", "named")

_MAYBE = r"[0-9][ ().-]*+[0-9]|@|\((?:at)\)|\[(?:at)\]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _matches(text: Column, kind_no: int, pattern: str, strict: bool) -> Column:
    """Array of the matches in order, each with the length of the text since the last one and
    a few characters on either side."""
    gaps = F.split(text, pattern, -1)
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), gaps.alias("gap"),
                         F.slice(gaps, 2, 2**31 - 1).alias("next"))
    hits = F.filter(found, lambda m: m["hit"].isNotNull())
    return F.transform(hits, lambda m, i: F.struct(
        F.lit(kind_no).alias("kind_no"), F.lit(strict).alias("strict"), i.alias("turn"), m["hit"].alias("hit"),
        F.char_length(m["gap"]).alias("skipped"), F.right(m["gap"], F.lit(24)).alias("before"),
        F.left(m["next"], F.lit(2)).alias("after")))


def _valid() -> Column:
    digits = F.regexp_replace("hit", "[^0-9]", "")
    n = F.char_length(digits)
    return (F.when(F.col("kind_no") == 1, F.col("hit").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
            .when(F.col("kind_no") == 2, n.between(16, 19) & F.call_function("luhn_check", digits))
            .when(F.col("kind_no") == 3, n.between(8, 15)).otherwise(True))


def _described(spans: DataFrame) -> DataFrame:
    """Numbers about the form and context of each span, for the trees."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    count = lambda pattern: F.char_length(F.regexp_replace("hit", pattern, "")).cast("double")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return spans.withColumns({
        "n_chars": F.char_length("hit").cast("double"), "n_digits": count("[^0-9]"), "n_letters": count("[^A-Za-z]"),
        "n_marks": count("[A-Za-z0-9]"), "n_groups": F.size(F.split("hit", "[^A-Za-z0-9]+")).cast("double"),
        "last_group": F.char_length(F.regexp_extract("hit", "([A-Za-z0-9]*)[^A-Za-z0-9]*$", 1)).cast("double"),
        "luhn": flag(F.call_function("luhn_check", digits)),
        "octets": flag(F.regexp_replace("hit", "[,:]", ".").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "joined_before": flag(F.col("before").rlike(r"[^\s(\[\"':;,]$")), "joined_after": flag(F.col("after").rlike(r"^[\w@-]")),
        "named": flag(F.col("before").rlike(r"(?i)(mail|contact|tel|phone|call|card|visa|ip|host)\W*$"))})


def _accepted(proposed: DataFrame, precision: float, seed: int) -> DataFrame:
    """The proposed spans that the boosted trees accept.

    Proposals that a strict span of their kind covers are the examples to find, all others
    those to leave. Trees are fitted on three quarters of the proposals; on the last quarter,
    each kind gets the lowest threshold from which up at least the share ``precision`` is right.
    A kind that never gets there accepts none. Proposals that look the same to the trees are
    one row with a weight."""
    spans = _described(proposed).withColumn("label", F.col("covered").cast("double"))
    draw = F.xxhash64(F.lit(seed), "hit", "before")
    examples = stored(spans.groupBy("label", *FEATURES, (F.pmod(draw, F.lit(4)) == 0).alias("kept_back"))
                      .agg(F.count(F.lit(1)).cast("double").alias("n")), "span-examples")
    if examples.where("not kept_back").agg(F.count_distinct("label")).first()[0] < 2:
        return spans.where("false")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=seed, weightCol="n").fit(assembler.transform(examples.where("not kept_back")))
    judge = lambda df: model.transform(assembler.transform(df)).withColumn(
        "likely", vector_to_array("probability")[1])
    bins = (judge(examples.where("kept_back")).groupBy("kind_no", F.floor(F.col("likely") * 50).alias("bin"))
            .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect())
    limits = F.lit(2.0)
    for kind in range(len(KINDS)):
        right = n = 0
        for b in sorted((b for b in bins if b.kind_no == kind), key=lambda b: -b.bin):
            right, n = right + b.right, n + b.n
            if right < precision * n:
                break
            limits = F.when((F.col("kind_no") == kind) & (F.col("likely") >= b.bin / 50), F.lit(b.bin / 50)).otherwise(limits)
    return judge(spans).where(F.col("likely") >= limits)


def find_personal_data(docs: DataFrame, text: str = "text", precision: float = 0.99, seed: int = 5) -> DataFrame:
    """Spans of personal data in every row of ``docs``: a column ``row`` with its other
    columns, ``base`` with the spans of the strict patterns and ``spans`` with these and the
    accepted ones. A span has ``kind_no`` (its place in KINDS), ``start`` and ``end`` in code
    points, the end exclusive; spans are ordered by kind and start.

    A null or empty text has no spans. Accepted spans never overlap strict ones. Only the
    spans and their surroundings leave the scan, never whole texts."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    searched = [_matches(content, no, patterns[kind], patterns is STRICT)
                for patterns in (STRICT, GENEROUS) for no, kind in enumerate(KINDS)]
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), others.alias("row"),
                              F.when(content.rlike(_MAYBE), F.concat(*searched)).alias("found")), "span-candidates")
    order = Window.partitionBy("id", "strict", "kind_no").orderBy("turn")
    hits = rows.select("id", F.inline("found"))
    end = F.sum(F.col("skipped") + F.char_length("hit")).over(order)
    hits = hits.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("hit"))
    hits = hits.where(~F.col("strict") | _valid())
    # nearest strict spans on either side tell whether a proposal overlaps one
    own, any_kind = Window.partitionBy("id", "kind_no"), Window.partitionBy("id")
    strict_end, strict_start = (F.when(F.col("strict"), F.col(c)) for c in ("end", "start"))

    def overlaps(part) -> Column:
        back = F.max(strict_end).over(part.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
        ahead = F.min(strict_start).over(part.orderBy("start").rangeBetween(0, Window.unboundedFollowing))
        return F.coalesce((back > F.col("start")) | (ahead < F.col("end")), F.lit(False))

    hits = stored(hits.withColumn("covered", overlaps(own)).withColumn("taken", overlaps(any_kind)), "spans")
    added = _accepted(hits.where("not strict"), precision, seed).where("not taken")
    span = F.struct("kind_no", "start", "end")
    parts = [hits.where("strict").select("id", span.alias("span"), F.lit(True).alias("base")),
             added.select("id", span.alias("span"), F.lit(False).alias("base"))]
    by_row = reduce(DataFrame.unionAll, parts).groupBy("id").agg(
        F.sort_array(F.collect_list(F.when(F.col("base"), F.col("span")))).alias("base"),
        F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.array().cast("array<struct<kind_no: int, start: bigint, end: bigint>>")
    return rows.select("id", "row").join(by_row, "id", "left").select(
        "row", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind_no"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind, and the spans."""
    found = find_personal_data(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(no: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind_no"] == no)).cast("long")

    counts = [count(no).alias(f"n_{kind}") for no, kind in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))

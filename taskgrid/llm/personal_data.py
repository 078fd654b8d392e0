"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Generators propose spans generously; they may overlap. Spans that pass the strict format check of
their kind always count. The rest - mistyped card numbers, card numbers within longer runs of digits,
written-out addresses, local phone numbers - are scored by boosted trees, which learn from the strict
spans how real data looks by format and context, without the checks themselves. Each kind's threshold
is the lowest score at which held-out spans were real often enough. Card numbers within longer runs
have a right check digit as well, so a lower score is enough for them.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskgrid.llm.spans import Pattern, add_matches, count_kind, join_spans, place_matches
from taskgrid.storage import materialize

#: Kinds in the order of their findings.
KINDS = ("email", "ip", "card", "phone")
#: Patterns start at the beginning of a run of their characters, or where the last match ended, and
#: keep what they took, so that very long runs take linear time.
GENERATORS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    Pattern("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", (".",)),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", ("+",)),
    Pattern(
        "email_words",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++"
        r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
        ("at)", "at]"),
    ),
    Pattern("phone_local", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
)
#: Share of real ones that held-out spans above a threshold must reach.
PRECISION = 0.95
#: Fewer held-out spans than this don't set a threshold.
MIN_HELD_OUT = 20
#: Fewest and most digits of a card number.
CARD_DIGITS = (13, 19)
#: Share of arbitrary numbers whose check digit is right by chance.
CHANCE = 0.1
FEATURES = ("length", "digits", "first_digit", "letters", "marks", "spaces", "dots", "tight_before", "tight_after", "cue", "kind_number")


def _digits(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_check() -> Column:
    """Whether ``value`` has the strict format of its ``kind``."""
    digits = _digits("value")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("value").rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
        .when(F.col("kind") == "card", F.length(digits).between(*CARD_DIGITS) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(False)
    )


def split_runs(spans: DataFrame) -> DataFrame:
    """Replace runs with more digits than a card number, and add the card numbers within runs.

    Added spans have the kind card_part. They begin and end with a group of digits, have a right check
    digit, keep the context of their run and may overlap.
    """
    least, most = CARD_DIGITS
    size = F.length(_digits("value"))
    columns = ["row", "kind", "value", "before", "after", "start", "end", "strict"]
    run = Window.partitionBy("row", "run").orderBy("at")
    group = F.regexp_extract_all("value", F.lit("[ -]?[0-9]+"), F.lit(0))
    parts = (
        spans.filter((F.col("kind") == "card") & ~F.col("strict") & (size > least))
        .select("row", F.col("start").alias("run"), "before", "after", F.posexplode(group).alias("at", "group"))
        .withColumn("start", F.col("run") + F.sum(F.length("group")).over(run) - F.length(_digits("group")))
        .withColumn("groups", F.collect_list("group").over(run.rowsBetween(0, most - 1)))
        .withColumn("count", F.explode(F.sequence(F.lit(1), F.size("groups"))))
        .withColumn("value", F.ltrim(F.array_join(F.slice("groups", 1, F.col("count")), ""), F.lit(" -")))
        .withColumns({"kind": F.lit("card"), "end": F.col("start") + F.length("value")})
        .filter(passes_check())
        .withColumns({"kind": F.lit("card_part"), "strict": F.lit(False)})
    )
    return spans.filter((F.col("kind") != "card") | (size <= most)).select(columns).union(parts.select(columns))


def _add_features(spans: DataFrame) -> DataFrame:
    def count(characters: str) -> Column:
        return F.length(F.regexp_replace("value", f"[^{characters}]", "")).cast("double")

    kind = F.substring_index("kind", "_", 1)
    return spans.withColumns(
        {
            "length": F.length("value").cast("double"),
            "digits": count("0-9"),
            "first_digit": F.coalesce(F.left(_digits("value"), F.lit(1)).try_cast("double"), F.lit(-1.0)),
            "letters": count("A-Za-z"),
            "marks": count("()+-"),
            "spaces": count(" "),
            "dots": count("."),
            "tight_before": F.col("before").rlike(r"[A-Za-z0-9_.=/-]$").cast("double"),
            "tight_after": F.col("after").rlike(r"^[A-Za-z0-9_=/-]").cast("double"),
            "cue": F.col("before").rlike(r"(?i)(mail|phone|tel|call|card|visa|address|contact|ip)\W*$").cast("double"),
            "kind_number": F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("double"),
        }
    )


def score_spans(spans: DataFrame) -> DataFrame:
    """Add ``extra``: whether a span that failed its check still looks real enough.

    ``spans`` has value, before, after, kind, strict and ``checked``, whether its kind has a check.
    Without both real and false examples nothing is added.
    """
    featured = _add_features(spans)
    # Copied documents repeat their spans; each one counts once.
    distinct = featured.filter("checked").dropDuplicates(["value", "before", "after", "kind"])
    held_out = F.pmod(F.xxhash64("value", "before", "after"), F.lit(5)) == 0
    labelled = distinct.select(*FEATURES, F.col("strict").cast("double").alias("label"), held_out.alias("held_out"))
    # All spans count; those with the same features are one example that weighs as much as all of them.
    examples = labelled.groupBy(labelled.columns).agg(F.count("*").cast("double").alias("weight"))
    examples = materialize(examples, "labelled_spans")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = rows.transform(examples.filter("not held_out"))
    if training.select("label").distinct().count() < 2:
        return spans.withColumn("extra", F.lit(False)).withColumn("score", F.lit(0.0))
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(training)
    score = F.get(vector_to_array("probability"), F.lit(1))
    bins = (
        model.transform(rows.transform(examples.filter("held_out")))
        .groupBy("kind_number", F.floor(score * 20).alias("bin"))
        .agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("real"))
        .collect()
    )
    # For each span that fails its check, so many others pass it by chance.
    by_chance = (1 - F.col("score")) * CHANCE / (1 - CHANCE)
    extra = (F.col("kind") == "card_part") & (by_chance <= (1 - PRECISION) * F.col("score"))
    for number in range(1, len(KINDS) + 1):
        n = real = 0
        threshold = None
        for b in sorted((b for b in bins if b.kind_number == number), key=lambda b: -b.bin):
            n, real = n + b.n, real + b.real
            if n >= MIN_HELD_OUT and real >= PRECISION * n:
                threshold = b.bin / 20
        if threshold is not None:
            extra |= (F.col("kind_number") == number) & (F.col("score") >= threshold)
    scored = model.transform(rows.transform(featured)).withColumn("score", score)
    return scored.withColumn("extra", ~F.col("strict") & extra).select(*spans.columns, "score", "extra")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each row of ``docs`` (doc_id, text): doc_id and ``found``.

    ``found`` is an array of (rank, start, end, kind, base), by kind in the order of KINDS, then
    start; ``base`` spans passed their check. The others count from the best scored one on, unless a base
    span or one that counts already overlaps them. Null and empty texts hold none. Repeated rows are searched each.
    """
    matched = materialize(
        add_matches(docs.select("doc_id", "text"), GENERATORS).withColumn("row", F.monotonically_increasing_id()),
        "candidates",
    )
    spans = place_matches(matched, "row").withColumn("strict", F.coalesce(passes_check(), F.lit(False)))
    spans = split_runs(materialize(spans, "spans")).withColumn("checked", F.col("kind").isin(*KINDS))
    scored = score_spans(spans).filter("strict or extra")
    # Spans that overlap, also through others, form one cluster.
    in_order = Window.partitionBy("row").orderBy("start", "end", "kind")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    clustered = scored.withColumn("begins", F.coalesce((F.col("start") >= reach).cast("int"), F.lit(1))).withColumn(
        "cluster", F.sum("begins").over(in_order)
    )
    ranked = F.struct((~F.col("strict")).alias("added"), (-F.col("score")).alias("worse"), "start", "end", "kind")

    def take(taken: Column, span: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"]))
        return F.when(span["added"] & overlaps, taken).otherwise(F.concat(taken, F.array(span)))

    kind = F.substring_index("kind", "_", 1)
    found = (
        clustered.groupBy("row", "cluster")
        .agg(F.sort_array(F.collect_list(ranked)).alias("spans"))
        .select("row", F.inline(F.aggregate("spans", F.slice("spans", 1, 0), take)))
        .select("row", F.struct(
            F.array_position(F.array(*map(F.lit, KINDS)), kind).alias("rank"), "start", "end", kind.alias("kind"),
            (~F.col("added")).alias("base"),
        ).alias("span"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("found"))
    )
    none = F.array().cast(found.schema["found"].dataType)
    return matched.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("found", none).alias("found"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = F.filter("found", lambda s: s["base"])
    return find_personal_data(docs).withColumn("base", base).select(
        "doc_id",
        *(count_kind("base", kind) for kind in KINDS),
        F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
        join_spans(F.col("found")).alias("spans"),
    )

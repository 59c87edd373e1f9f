"""Personal data in texts: spans that fixed rules accept, and further ones that gradient-boosted trees accept.

Four kinds are found: e-mail addresses, network addresses, card numbers and phone numbers. Rules with a strict form
find the clear cases. Generators with a loose form also propose numbers without a country code, addresses spelled with
"(at)", or one of two numbers that stand side by side; their spans may overlap, and most are dates, prices and the like.
Boosted trees rate each proposal by its format and by the words around it. They are trained on labelled proposals, of
which a third is held out to find, for each kind, the lowest score that still keeps the promised precision. What lies
inside a span of the strict rules is not proposed again.

Everything runs as DataFrame expressions and Spark's own trees; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.shared import bounded_sample, uniform
from filmlake.store import stored

KINDS = ["email", "ip", "card", "phone"]
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: (kind, whether a strict rule, pattern). Possessive quantifiers and the looks behind keep long runs of one kind of
#: character linear; they change no match.
PATTERNS = [
    ("email", True, rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++"),
    ("ip", True, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", True, r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", True, r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email", False, rf"(?i)(?<!{_LOCAL}){_LOCAL}{{1,64}}+\x20?(?:@|\(at\)|\[at\]|\bat\b)\x20?{_HOST}{{1,63}}+(?:(?:\.|\x20?(?:\(dot\)|\[dot\]|\bdot\b)\x20?){_HOST}{{2,63}}+){{1,8}}"),
    ("ip", False, r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){2,7}(?::?[0-9A-Fa-f]{1,4}){1,6}(?![0-9A-Za-z:])"),
    ("card", False, r"(?<![0-9A-Za-z])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2}[\x20-][0-9]{1,7}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5})(?![0-9A-Za-z])"),
    ("phone", False, r"(?<![0-9A-Za-z.])\+?(?:\([0-9]{1,5}\)|[0-9]{1,5})(?:[\x20.-]{0,2}(?:\([0-9]{1,5}\)|[0-9]{2,5})){1,6}(?![0-9A-Za-z])"),
]
#: What a text must hold for a pattern to be tried at all.
_NEEDS = {"email": r"@|(?i:[(\[]at[)\]]|\bdot\b)", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
#: Characters kept before and after a proposal, for the words around it.
AROUND = 40
NUMBERS = [*KINDS, "length", "digits", "groups", "longest", "first", "marks", "letters", "plus", "brackets", "valid", "joined"]


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def _holds(kind: Column, text: Column) -> Column:
    """Whether a match has the numbers that its kind asks for."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    card = _digits(text).between(12, 19) & F.call_function("luhn_check", F.regexp_replace(text, "[^0-9]", ""))
    return (
        F.when(kind == "ip", text.rlike(rf"^{part}(?:\.{part}){{3}}$")).when(kind == "card", card)
        .when(kind == "phone", _digits(text).between(9, 15)).otherwise(F.lit(True))
    )


def cut(docs: DataFrame) -> DataFrame:
    """(row, doc_id, cuts): each text cut at the matches of every pattern; row numbers the rows.

    Of what lies between two matches only the length and both ends are kept.
    """
    text = F.coalesce("text", F.lit(""))

    def parts(number: int, kind: str, pattern: str) -> Column:
        zipped = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        part = lambda z: F.struct(
            F.left(z["0"], F.lit(AROUND)).alias("head"), F.right(z["0"], F.lit(AROUND)).alias("tail"),
            F.length(z["0"]).alias("gap"), z["1"].alias("found"),
        )
        return F.when(text.rlike(_NEEDS[kind]), F.struct(F.lit(number).alias("pattern"), F.transform(zipped, part).alias("parts")))

    cuts = F.array(*[parts(n, kind, pattern) for n, (kind, _, pattern) in enumerate(PATTERNS)])
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.filter(cuts, lambda c: F.size(c["parts"]) > 1).alias("cuts"))


def proposals(texts: DataFrame) -> DataFrame:
    """(row, kind, start, end, candidate, before, after, strict) of every span that a pattern proposes in ``cut`` texts.

    start and end count characters from 0, end exclusive. strict marks spans that a strict rule accepts.
    """
    pieces = texts.select("row", F.inline("cuts")).select("row", "pattern", F.posexplode("parts").alias("nth", "part")).select("row", "pattern", "nth", "part.*")
    order = Window.partitionBy("row", "pattern").orderBy("nth")
    size = F.coalesce(F.length("found"), F.lit(0))
    placed = pieces.withColumns({"end": F.sum(F.col("gap") + size).over(order), "after": F.lead("head").over(order)}).where("found is not null")
    kind, strict = (F.element_at(F.lit([p[i] for p in PATTERNS]), F.col("pattern") + 1) for i in (0, 1))
    named = placed.select("row", kind.alias("kind"), strict.alias("strict"), (F.col("end") - size).alias("start"), "end", F.col("found").alias("candidate"), F.col("tail").alias("before"), "after")
    digits = _digits(F.col("candidate"))
    loose = ~F.col("strict") & ((F.col("kind") != "phone") | digits.between(7, 15))
    kept = named.where(loose | (F.col("strict") & _holds(F.col("kind"), F.col("candidate"))))
    best = F.max(F.struct("strict", "before", "after")).alias("best")
    once = kept.groupBy("row", "kind", "start", "end", "candidate").agg(best).select("row", "kind", "start", "end", "candidate", "best.*")
    # All spans that start no later, those with the same start included.
    known = F.max(F.when(F.col("strict"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    return once.withColumn("known", known).where("strict or known is null or known < end").drop("known")


def described(found: DataFrame) -> DataFrame:
    """``found`` with the numbers in ``NUMBERS`` and ``around``, the neighbouring words as marked terms."""
    c, groups = F.col("candidate"), F.regexp_extract_all("candidate", F.lit("([0-9]+)"))
    before, after = (F.coalesce(x, F.lit("")) for x in ("before", "after"))
    words = F.filter(F.split(F.lower(before), r"[^\p{L}]+"), lambda w: w != "")
    terms = F.array(
        F.concat(F.lit("1 "), F.coalesce(F.get(words, F.size(words) - 1), F.lit(""))),
        F.concat(F.lit("2 "), F.coalesce(F.get(words, F.size(words) - 2), F.lit(""))),
        F.concat(F.lit("sign "), F.regexp_extract(before, r"(\S?)\s*$", 1)),
    )
    return found.withColumns({
        **{k: (F.col("kind") == k).cast("double") for k in KINDS},
        "length": F.length(c).cast("double"), "digits": _digits(c).cast("double"), "groups": F.size(groups).cast("double"),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double"),
        "first": F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0)).cast("double"),
        "marks": F.regexp_count(c, F.lit("[.:-]")).cast("double"), "letters": F.regexp_count(c, F.lit("[A-Za-z]")).cast("double"),
        "plus": c.startswith("+").cast("double"), "brackets": c.rlike(r"[(\[]").cast("double"),
        "valid": F.coalesce(_holds(F.col("kind"), c), F.lit(False)).cast("double"),
        "joined": (before.rlike(r"[^\s(\[\"':,]$") | after.rlike(r"^[^\s)\]\"',.;!?]")).cast("double"), "around": terms,
    })


def train(labelled: DataFrame, precision: float = 0.95, sample: int = 20_000, trees: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Trees fitted on two thirds of at most about ``sample`` labelled proposals, and (kind, least): the lowest score,
    not below one half, from which on at least ``precision`` of the other third are personal data. Kinds without such a
    score are missing."""
    rows = labelled.where("candidate is not null and is_personal is not null")
    rows = bounded_sample(rows, sample, F.col("candidate"), F.col("before"), F.col("after"))
    rows = stored(described(rows).withColumn("label", F.col("is_personal").cast("double")))
    held_out = uniform(F.lit("held out"), F.col("candidate")) < 1 / 3
    terms = HashingTF(inputCol="around", outputCol="terms", numFeatures=256, binary=True)
    vector = VectorAssembler(inputCols=[*NUMBERS, "terms"], outputCol="features")
    boosted = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.2, seed=7)
    model = PipelineModel([terms, vector, boosted.fit(vector.transform(terms.transform(rows.where(~held_out))))])
    rated = stored(model.transform(rows.where(held_out)).select("kind", "label", vector_to_array("probability")[1].alias("score")))
    # Rows with equal scores are accepted together: the window reaches to the last of them.
    share = F.avg("label").over(Window.partitionBy("kind").orderBy(F.desc("score")))
    return model, stored(rated.withColumn("share", share).where((F.col("share") >= precision) & (F.col("score") >= 0.5)).groupBy("kind").agg(F.min("score").alias("least")))


def find_personal_data(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``; spans hold start, kind, end, strict and score, in order.

    start and end count characters from 0, end exclusive. Spans of the strict rules are always there, with score 1;
    others need a score that the labelled proposals show to be good enough for their kind. Spans may overlap. Null and
    empty texts have none, and rows that share a doc_id come back each with its own spans. ``labelled`` has kind,
    candidate, before, after and is_personal; unless it holds both sorts, only the strict rules count.
    """
    texts = stored(cut(docs))
    found = stored(proposals(texts))
    spans = found.where("strict").select("row", "kind", "start", "end", "strict", F.lit(1.0).alias("score"))
    if labelled.where("candidate is not null").select("is_personal").na.drop().distinct().count() == 2:
        model, least = train(labelled)
        rated = model.transform(described(found.where("not strict"))).withColumn("score", vector_to_array("probability")[1])
        rated = rated.select("row", "kind", "start", "end", "strict", "score").join(least, "kind").where("score >= least").drop("least")
        spans = spans.unionByName(rated)
    order = F.array_position(F.lit(KINDS), F.col("kind")).cast("int").alias("order")
    kept = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order, "end", "kind", "strict", "score"))).alias("spans"))
    whole = texts.select("row", "doc_id").join(kept, "row", "left")
    span = lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "strict", "score")])
    return whole.select("doc_id", F.coalesce(F.transform("spans", span), F.array().cast("array<struct<kind:string,start:bigint,end:bigint,strict:boolean,score:double>>")).alias("spans"))

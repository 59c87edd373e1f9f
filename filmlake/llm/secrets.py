"""Secret scan with a random forest that removes false findings.

Long runs of letters, digits and key characters are candidates for passwords, tokens and keys, and so is all that a
text assigns to a name such as password or API_KEY. But most are identifiers, numbers, checksums or plain words. Each
candidate is described by its length and mix of characters, by how often it
changes between kinds of characters, by how much of it is made of known words, and by the path and the words next
to it, also those in its own word. A random forest trained on labelled findings turns this into a chance that the candidate is a secret.

Everything runs as DataFrame expressions and Spark's own forest; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.shared import bounded_sample
from filmlake.store import stored

#: A candidate in any place: at least 16 key characters in a row, one of them a digit.
CANDIDATE = r"(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}"
#: A word of the texts counts as known from this many occurrences per document on, so it means the same at every size.
KNOWN = 0.002
#: What stands before an assigned secret: a credential name with = or : after it, or the word bearer.
_NAME = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?)[\"'`]?\s*"
BEFORE = rf"(?i)(?:{_NAME}(?:=>|:=|==?|:)\s*|\bbearer\s+)"
#: Group 1 is a value assigned in the last word, whatever its length and marks: up to the closing quote, or without
#: the punctuation that ends it.
ASSIGNED = BEFORE + r"""(?=\S+$)(?!bearer$)["'`]?((?<=")[^"\s]+|(?<=')[^'\s]+|(?<=`)[^`\s]+|(?<!["'`])[^\s"'`=:>]\S*(?<![.,;]))"""
NUMBERS = ["named", "length", "digits", "capitals", "marks", "distinct", "changes", "dictionary"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, nth, candidate, path, near) of every candidate in every text.

    nth counts the words of the text from 0. near holds the two words before, the one after and what stands before the
    candidate in its own word, lower-cased. Of a quoted value with spaces, the first word is the candidate. Null and
    empty texts have none.
    """
    # Exploding the one array keeps Spark from splitting the text again for every use of its words.
    split = F.explode(F.array(F.split("text", r"[\x20\x09-\x0D]+"))).alias("words")
    assigns = F.col("text").rlike(rf"(?i){_NAME}[:=]|bearer\s")
    words = docs.where(F.col("text").rlike(CANDIDATE) | assigns)
    words = words.select("doc_id", F.col(path).cast("string").alias("path"), assigns.alias("assigns"), split)
    phrase = lambda i: F.concat_ws(" ", *[F.get("words", i + step) for step in (-2, -1, 0)])
    holds = lambda w, i: w.rlike(CANDIDATE) | (F.col("assigns") & phrase(i).rlike(ASSIGNED))
    at = F.filter(F.transform("words", lambda w, i: F.when(holds(w, i), i)), lambda i: i.isNotNull())
    found = words.withColumn("nth", F.explode(at))
    word = F.get("words", F.col("nth"))
    runs = F.regexp_extract_all(word, F.lit(f"({CANDIDATE})"))
    values = F.regexp_extract_all(phrase(F.col("nth")), F.lit(ASSIGNED))
    every = F.concat(runs, F.filter(values, lambda v: ~F.array_contains(runs, v)))
    around = [F.get("words", F.col("nth") + step) for step in (-2, -1, 1)]
    found = found.select("doc_id", "nth", "path", word.alias("word"), F.array(*around).alias("around"), F.explode(every).alias("candidate"))
    own = F.expr("substring_index(word, candidate, 1)")
    near = F.transform(F.concat("around", F.array(own)), F.lower)
    return found.select("doc_id", F.col("nth").cast("long"), "candidate", "path", near.alias("near"))


def named(near: Column) -> Column:
    """Whether the words in ``near`` assign the candidate to a credential name."""
    before = F.concat_ws(" ", F.get(near, F.lit(0)), F.get(near, F.lit(1)), F.coalesce(F.get(near, F.lit(3)), F.lit("")))
    return F.coalesce(before.rlike(BEFORE + "[\"'`]?$"), F.lit(False))


def known_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Runs of letters in the candidates that are also words of the texts, at least ``KNOWN`` times per document."""
    runs = found.select(F.explode(_runs(F.col("candidate"))).alias("word")).distinct()
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\S)([a-z]{3,})(?!\S)"))).alias("word"))
    counted = words.join(stored(runs), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return stored(counted.where(F.col("n") >= KNOWN * docs.count()).select("word"))


def _runs(candidate: Column) -> Column:
    return F.regexp_extract_all(F.lower(candidate), F.lit("([a-z]{3,})"))


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the numbers in ``NUMBERS`` and ``around``, the path and neighbouring words as marked terms."""
    c, n = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / n
    change = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Za-z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"
    distinct = found.select("candidate").distinct()
    covered = distinct.withColumn("word", F.explode(_runs(c))).join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    near = F.transform("near", lambda w, i: F.concat(F.lit("near "), i.cast("string"), F.lit(" "), F.regexp_replace(F.coalesce(w, F.lit("")), r"[^\p{L}=:]+", "")))
    path = F.transform(F.split(F.lower(F.coalesce("path", F.lit(""))), r"[^a-z]+"), lambda w: F.concat(F.lit("path "), w))
    return found.join(covered, "candidate", "left").withColumns({
        "named": named(F.col("near")).cast("double"), "length": n.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"), "marks": share("[^A-Za-z0-9]"),
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / n, "changes": share(change),
        "dictionary": F.coalesce(F.col("covered") / n, F.lit(0.0)), "around": F.concat(near, path),
    }).drop("covered")


def train(labelled: DataFrame, words: DataFrame, sample: int = 20_000, trees: int = 60) -> PipelineModel:
    """A forest fitted on at most about ``sample`` labelled findings (candidate, path, near, is_secret)."""
    rows = bounded_sample(labelled.where("candidate is not null and is_secret is not null"), sample, F.col("candidate"), F.col("near"))
    rows = described(rows, words).withColumn("label", F.col("is_secret").cast("double"))
    terms = HashingTF(inputCol="around", outputCol="terms", numFeatures=256, binary=True)
    vector = VectorAssembler(inputCols=[*NUMBERS, "terms"], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, featureSubsetStrategy="0.3", seed=7)
    rows = stored(rows)
    return PipelineModel([terms, vector, forest.fit(vector.transform(terms.transform(rows)))])


def scan(docs: DataFrame, labelled: DataFrame, path: str = "source", least: float = 0.5) -> DataFrame:
    """(doc_id, nth, candidate, score, is_secret) of every candidate in ``docs``.

    ``labelled`` holds earlier findings with the columns of ``candidates`` and is_secret. is_secret of the result
    means a score of at least ``least``. A candidate that stands in a text twice, or in repeated rows, is found
    each time. With no labelled finding, nothing can be ruled out: every candidate has score 1.
    """
    found = stored(candidates(docs, path))
    columns = ["doc_id", "nth", "candidate"]
    if labelled.where("candidate is not null and is_secret is not null").isEmpty():
        return found.select(*columns, F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    words = known_words(docs, found.select("candidate").unionByName(labelled.select("candidate")))
    score = vector_to_array("probability")[1]
    out = train(labelled, words).transform(described(found, words)).withColumn("score", score)
    return out.select(*columns, "score", (F.col("score") >= least).alias("is_secret"))

"""Finding secrets in texts, with a forest that tells them from lookalikes.

Everything runs in the JVM: SQL functions find and describe the candidates, and
a random forest trained on labelled findings decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A candidate is a run of this many key characters or more, with a digit.
CANDIDATE = "[A-Za-z0-9+/_-]{16,}"

#: The places right behind such a run.
BEHIND = "(?![A-Za-z0-9+/_-])(?<=[A-Za-z0-9+/_-]{16})"

#: Words that people use in placeholders, and words near real and near harmless long strings.
DICTIONARY = ("example", "sample", "dummy", "placeholder", "changeme", "your", "test", "key", "token", "secret", "password", "user", "path", "file", "build", "version")
SECRET_WORDS = ("key", "token", "secret", "password", "passwd", "credential", "auth", "bearer")
HARMLESS_WORDS = ("commit", "sha", "checksum", "digest", "md5", "hash", "uuid", "revision", "etag", "id")

FEATURES = ("length", "changes", "distinct", "hex", "covered", "in_tests", "secret_word", "harmless_word", "assigned")


def _any(words: Sequence[str]) -> str:
    return f"(?i)({'|'.join(words)})"


def secret_candidates(docs: DataFrame) -> DataFrame:
    """Candidates with their features: doc_id, path, place (of the word), run (in the word), candidate and FEATURES.

    ``docs`` has doc_id, text and path. Rows are dropped early if their text
    has no long run; null texts have no candidates, and a null path counts as
    no test folder. A string that occurs twice is found twice, also within one
    word, as in JSON or URLs. What surrounds a candidate are the words next to
    its own, and its own word from the run before.
    """
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "path", F.split("text", r"\s+").alias("words"))
    found = rows.select("doc_id", "path", "words", F.posexplode_outer("words").alias("place", "word")).where(F.col("word").rlike(CANDIDATE))
    near = F.concat_ws(" ", *[F.get("words", F.col("place") - k) for k in (3, 2, 1)], F.get("words", F.col("place") + 1))
    signs = {"secret_word": _any(SECRET_WORDS), "harmless_word": rf"(?i)\b({'|'.join(HARMLESS_WORDS)})\b", "assigned": "[=:]"}
    found = found.select("doc_id", "path", "place", "word", near.alias("near")).select("doc_id", "path", "place", "word", *[F.col("near").rlike(sign).alias(name) for name, sign in signs.items()])
    # every part but the last ends with a run
    found = found.select("doc_id", "path", "place", *signs, F.posexplode_outer(F.split("word", BEHIND)).alias("run", "part"))
    found = found.select("doc_id", "path", "place", "run", *signs, F.regexp_extract("part", CANDIDATE, 0).alias("candidate"), F.regexp_extract("part", f"^(.*?){CANDIDATE}", 1).alias("before")).where(F.col("candidate").rlike("[0-9]"))
    length = F.length("candidate")
    number = lambda condition: condition.cast("double")
    return found.select(
        "doc_id", "path", "place", "run", "candidate",
        length.cast("double").alias("length"),
        ((F.size(F.split("candidate", "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])")) - 1) / length).alias("changes"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / length).alias("distinct"),
        number(F.col("candidate").rlike("^[0-9a-f-]+$")).alias("hex"),
        (1 - F.length(F.regexp_replace("candidate", _any(DICTIONARY), "")) / length).alias("covered"),
        number(F.coalesce(F.col("path").rlike("(?i)(test|example|docs|fixture)"), F.lit(False))).alias("in_tests"),
        *[number(F.col(name) | F.col("before").rlike(sign)).alias(name) for name, sign in signs.items()],
    )


def fit_secret_filter(findings: DataFrame, most: int = 50_000, trees: int = 40, depth: int = 8) -> PipelineModel | None:
    """Train on labelled candidates (FEATURES and ``secret``, 0 or 1), about ``most`` at most; None without any."""
    labelled = findings.where(F.col("secret").isNotNull()).withColumn("secret", F.col("secret").cast("double"))
    known = labelled.count()
    if not known:
        return None
    share = min(1.0, most / known)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "place"), F.lit(1_000_000)) < share * 1_000_000)
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(chosen)


def find_secrets(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """All candidates with ``probability`` and ``secret`` (from ``threshold`` on); strings are given as digests.

    Without a model nothing is filtered: every candidate has probability 1.
    """
    found = secret_candidates(docs)
    probability: Column = F.lit(1.0) if model is None else vector_to_array("probability")[1]
    scored = (found if model is None else model.transform(found)).select("doc_id", "path", "place", "run", F.sha2("candidate", 256).alias("candidate_sha256"), F.col("length").cast("int").alias("length"), probability.alias("probability"))
    return scored.withColumn("secret", F.col("probability") >= threshold)

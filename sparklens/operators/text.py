"""Text operators: cleaning, tokens, TF-IDF, search, frequencies, stemming,
rule-based sentiment and hashed embeddings.

Documents are rows; term statistics are long tables (doc, term, ...), so
vocabulary work is grouping and joining rather than dense matrices.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from sparklens.functions import text as T
from sparklens.session import broadcast_up_to, stored

#: Terms that are broadcast at most.
VOCABULARY = 500_000


def _lit_array(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def _any_of(words: Sequence[str]) -> str:
    """A regex for these words that shares their beginnings, so most other words fail at their first letters."""
    tails: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        if word:
            tails.setdefault(word[0], []).append(word[1:])
    found = [re.escape(first) + _any_of(rest) + ("?" if "" in rest and any(rest) else "") for first, rest in tails.items()]
    return f"(?:{'|'.join(found)})" if found else ""


def clean_text(col: Column, stopwords: Sequence[str] = T.ENGLISH_STOP_WORDS) -> Column:
    """Lower-case; non a-z to space; drop stop words; collapse spaces; trim.

    After the first step the text holds only a-z and spaces, so removing
    whole words with one word-boundary regex equals filtering the tokens;
    all three replacements run in generated code.
    """
    letters = F.regexp_replace(F.lower(col), "[^a-z]", " ")
    if any(stopwords):
        letters = F.regexp_replace(letters, f"\\b{_any_of(stopwords)}\\b", " ")
    return F.trim(F.regexp_replace(letters, " +", " "))


def has_words(col: Column, stopwords: Sequence[str] = T.ENGLISH_STOP_WORDS) -> Column:
    """Whether :func:`clean_text` leaves anything of a text; the search ends at the first word it leaves."""
    plain = _any_of([w for w in stopwords if re.fullmatch("[a-z]+", w)])  # no other word is left to be removed
    return F.lower(col).rlike(f"(?<![a-z])(?!{plain}(?![a-z]))[a-z]" if plain else "[a-z]")


def strip_special(col: Column) -> Column:
    """Delete every character but ASCII letters, digits and white space."""
    return F.regexp_replace(col, "[^A-Za-z0-9 \\t\\n\\r\\f\\u000B]", "")


def tokens(col: Column, pattern: str = T.WORD_TOKEN, stopwords: Sequence[str] | None = None) -> Column:
    """Regex tokens of the lower-cased text, optionally without stop words."""
    toks = F.regexp_extract_all(F.lower(col), F.lit(pattern), 0)
    if stopwords:
        stop = list(stopwords)
        toks = F.filter(toks, lambda w: ~w.isin(stop))
    return toks


def term_counts(df: DataFrame, id_col: str, toks: Column) -> DataFrame:
    """(id, term, tf) for every term occurring in a document."""
    return (df.select(F.col(id_col), F.explode(toks).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def tfidf(df: DataFrame, id_col: str, toks: Column, min_df: int = 1, max_df_share: float = 1.0) -> DataFrame:
    """Smoothed TF-IDF, L2-normalised per document over the kept vocabulary.

    idf = ln((1 + N) / (1 + df)) + 1. The vocabulary keeps terms with
    min_df <= df <= max_df_share * N. Returns (id, term, tf, df, weight).

    The tokens are kept, so texts are read once. Up to ``VOCABULARY`` terms are
    sent to the documents; then terms and norms need no shuffle of all weights.
    """
    df = df.select(id_col, toks.alias("_toks")).cache()
    n_docs = df.count()
    tf = term_counts(df, id_col, F.col("_toks"))
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    dfs = stored(dfs.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_share) * n_docs)), "terms")
    w = tf.join(broadcast_up_to(dfs, VOCABULARY), "term").withColumn(
        "_w", F.col("tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0))
    norm = w.groupBy(id_col).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return (w.join(norm, id_col).select(id_col, "term", F.col("tf").cast("bigint").alias("tf"),
                                        F.col("df").cast("bigint").alias("df"),
                                        (F.col("_w") / F.col("_norm")).alias("weight")))


def search(weights: DataFrame, id_col: str, query_terms: Sequence[str], k: int = 100, n_docs: int | None = None) -> DataFrame:
    """Cosine similarity of a query with TF-IDF documents; the k best (> 0).

    The query's own term counts are weighted with the documents' idf and
    L2-normalised; only documents sharing a term are touched (join on term).
    ``n_docs`` counts all documents, also those without terms; by default only
    documents that have weights count.
    """
    spark = weights.sparkSession
    counts: dict[str, int] = {}
    for t in query_terms:
        counts[t] = counts.get(t, 0) + 1
    if not counts:
        return spark.createDataFrame([], f"rank int, {id_col} bigint, similarity double")
    q = spark.createDataFrame(list(counts.items()), "term string, qtf bigint")
    idf = weights.select("term", "df").distinct()
    n_docs = weights.select(id_col).distinct().count() if n_docs is None else n_docs
    qw = (q.join(idf, "term").withColumn("_qw", F.col("qtf") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)))
    qnorm = qw.agg(F.sqrt(F.sum(F.col("_qw") * F.col("_qw")))).first()[0]
    if not qnorm:
        return spark.createDataFrame([], f"rank int, {id_col} bigint, similarity double")
    qw = qw.select("term", (F.col("_qw") / qnorm).alias("_qw"))
    sims = (weights.join(F.broadcast(qw), "term").groupBy(id_col)
            .agg(F.sum(F.col("weight") * F.col("_qw")).alias("similarity")).where(F.col("similarity") > 0))
    top = sims.orderBy(F.col("similarity").desc(), F.col(id_col)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("similarity").desc(), F.col(id_col))).cast("int")
                      .alias("rank"), id_col, "similarity")


def top_terms(df: DataFrame, group: Column, toks: Column, k: int) -> DataFrame:
    """The k most frequent terms per group, ties by term: (grp, word, rank, count)."""
    ex = df.select(group.alias("grp"), F.explode(toks).alias("word"))
    counts = ex.groupBy("grp", "word").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("grp").orderBy(F.col("count").desc(), F.col("word").cast("binary"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("grp", "word", "rank", "count")


def vocabulary(counts: DataFrame, k: int) -> DataFrame:
    """The k terms with the highest total count, ties by term."""
    tot = counts.groupBy("term").agg(F.sum("count").alias("_total"))
    return tot.orderBy(F.col("_total").desc(), F.col("term").cast("binary")).limit(k).select("term")


_stem_udf = F.pandas_udf(lambda s: s.map(T.porter_stem), StringType())


def stem_documents(df: DataFrame, id_col: str, text: Column,
                   stopwords: Sequence[str] = T.ENGLISH_STOP_WORDS) -> DataFrame:
    """Letters only, lower-case, split, drop stop words, stem, rejoin.

    Stemming runs once per distinct word (the vocabulary is small next to
    the corpus), then words are joined back and regrouped in order.
    """
    words = F.split(F.lower(F.regexp_replace(text, "[^a-zA-Z]", " ")), "\\s+")
    stop = list(stopwords)
    words = F.filter(words, lambda w: (w != "") & ~w.isin(stop))
    ex = df.select(F.col(id_col), F.posexplode(words).alias("pos", "word"))
    vocab = ex.select("word").distinct()
    stems = vocab.select("word", _stem_udf(F.col("word")).alias("stem"))
    joined = ex.join(stems, "word")
    out = joined.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("_s"))
    out = out.select(id_col, F.transform("_s", lambda s: s["stem"]).alias("stems"))
    out = df.select(id_col).join(out, id_col, "left").withColumn(
        "stems", F.coalesce("stems", F.array().cast("array<string>")))
    return out.withColumn("stemmed", F.array_join("stems", " "))


def sentiment_scores(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """Rule-based compound sentiment in [-1, 1] per document.

    Tokens are exploded with their three predecessors (shifted copies of the
    token array, zipped), joined to the small fixed lexicon (broadcast), and
    summed per document with partial aggregation. A negation among the three
    preceding words flips and damps a valence, boosters and dampeners shift
    it, capitalised words are emphasised in mixed-case text, words before the
    first 'but' weigh half and after it one and a half, and exclamation
    marks add emphasis. The sum s is normalised as s / sqrt(s^2 + 15).
    Documents without lexicon words score 0.
    """
    spark = df.sparkSession
    lex = spark.createDataFrame(list(T.SENTIMENT_LEXICON.items()), "word string, base double")
    boost = spark.createDataFrame([(k, float(v)) for k, v in T.BOOSTERS.items()], "word string, dir double")
    t = F.coalesce(F.col(text), F.lit(""))
    toks = F.regexp_extract_all(t, F.lit("[A-Za-z][A-Za-z']*"), 0)
    docs = df.select(F.col(id_col), toks.alias("_t"), (t != F.upper(t)).alias("_mixed"),
                     (F.length(t) - F.length(F.regexp_replace(t, "!", ""))).alias("_bangs"))
    low = F.transform("_t", lambda x: F.lower(x))
    docs = docs.withColumn("_low", low).withColumn("_but", F.array_position("_low", "but"))
    pad = lambda k: F.slice(F.concat(F.array_repeat(F.lit(None).cast("string"), k), F.col("_low")), 1, F.size("_low"))
    zipped = F.arrays_zip(F.col("_t").alias("tok"), F.col("_low").alias("w"), pad(1).alias("p1"), pad(2).alias("p2"),
                          pad(3).alias("p3"), F.sequence(F.lit(1), F.greatest(F.size("_low"), F.lit(1))).alias("pos"))
    ex = docs.select(id_col, "_mixed", "_but", F.explode(zipped).alias("z")).select(id_col, "_mixed", "_but", "z.*")
    hits = ex.join(F.broadcast(lex), F.col("w") == lex.word).drop("word")
    for k, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
        b = boost.select(F.col("word").alias(f"_bw{k}"), F.col("dir").alias(f"_b{k}"))
        hits = hits.join(F.broadcast(b), F.col(f"p{k}") == F.col(f"_bw{k}"), "left").drop(f"_bw{k}")
    sign = F.signum("base")
    caps = F.when(F.col("_mixed") & (F.length("tok") > 1) & (F.col("tok") == F.upper("tok")), sign * T.CAPS_STEP)
    shift = sum((F.coalesce(F.col(f"_b{k}"), F.lit(0.0)) * T.BOOST_STEP * d * sign
                 for k, d in ((1, 1.0), (2, 0.95), (3, 0.9))), F.lit(0.0))
    negs = list(T.NEGATIONS)
    negated = F.coalesce(F.col("p1").isin(negs), F.lit(False)) | F.coalesce(F.col("p2").isin(negs), F.lit(False)) | \
        F.coalesce(F.col("p3").isin(negs), F.lit(False))
    v = F.col("base") + F.coalesce(caps, F.lit(0.0)) + shift
    v = F.when(negated, v * T.NEGATION_SCALE).otherwise(v)
    weight = (F.when(F.col("_but") == 0, 1.0).when(F.col("pos") < F.col("_but"), 0.5)
              .when(F.col("pos") > F.col("_but"), 1.5).otherwise(1.0))
    sums = hits.groupBy(id_col).agg(F.sum(v * weight).alias("_s"))
    out = df.select(F.col(id_col), F.coalesce(F.col(text), F.lit("")).alias("_txt")).join(sums, id_col, "left")
    bangs = F.least(F.length("_txt") - F.length(F.regexp_replace("_txt", "!", "")), F.lit(4))
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    s = s + F.signum(s) * bangs * T.EXCLAMATION_STEP
    score = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + T.NORMALISER_ALPHA)))
    return out.select(id_col, score.alias("sentiment"))


def sentiment_label(score: Column, cut: float = 0.05) -> Column:
    return F.when(score >= cut, "Positive").when(score <= -cut, "Negative").otherwise("Neutral")


def hashed_embedding(text: Column, dim: int = 64, seed: int = 42) -> Column:
    """A deterministic bag-of-hashed-words encoder: mean-pooled, L2-normalised.

    Each token hashes to one of ``dim`` buckets and a sign. The pooled vector is
    the mean over tokens (divisor clamped at 1e-9), then scaled to unit length.
    """
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(T.WORD_TOKEN), 0)

    @F.arrow_udf("array<double>")
    def pooled(hashes: pa.Array) -> pa.Array:
        count = np.diff(hashes.offsets.to_numpy())
        token = hashes.flatten().to_numpy()
        place = np.repeat(np.arange(len(count)), count) * dim + token % dim
        sign = np.where((token >> 32) % 2 == 0, 1.0, -1.0)
        vec = np.bincount(place, sign, minlength=len(count) * dim).reshape(-1, dim) / np.maximum(count, 1e-9)[:, None]
        norm = np.zeros(len(count))
        for j in range(dim):
            norm += vec[:, j] * vec[:, j]
        vec /= np.maximum(np.sqrt(norm), 1e-12)[:, None]
        return pa.ListArray.from_arrays(np.arange(0, vec.size + 1, dim, dtype=np.int32), pa.array(vec.ravel()))

    return pooled(F.transform(toks, lambda t: F.xxhash64(F.lit(seed), t)))


def hashed_embeddings(df: DataFrame, id_col: str, text: str, dim: int = 64, seed: int = 42) -> DataFrame:
    """The id and the :func:`hashed_embedding` of every document."""
    return df.select(F.col(id_col), hashed_embedding(F.col(text), dim, seed).alias("embedding"))


def l2_normalize(vec: Column) -> Column:
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda a, v: a + v * v))
    return F.transform(vec, lambda v: v / F.greatest(norm, F.lit(1e-12)))


def embed_with_encoder(df: DataFrame, text: str, encode: Callable[[list[str]], np.ndarray],
                       batch_size: int = 128, max_chars: int = 20000, out: str = "embedding") -> DataFrame:
    """Embed texts with a caller's batch encoder inside Arrow batches.

    Within each batch, texts are sorted by length so similar lengths share a
    model call, and results are put back in row order. The encoder returns
    one pooled vector per text. Texts of more than ``max_chars`` are encoded in
    pieces, cut before white space where possible; their vector is the mean of
    the pieces' vectors, weighted by length.
    """
    schema = StructType([*df.schema.fields, StructField(out, ArrayType(FloatType()))])
    piece = re.compile(rf"(?s).{{1,{max_chars}}}(?=\s|\Z)|.{{1,{max_chars}}}")

    def run(it):
        for pdf in it:
            texts = pdf[text].fillna("").tolist()
            pieces = [(i, p) for i, t in enumerate(texts) for p in piece.findall(t) or [""]]
            pieces.sort(key=lambda x: len(x[1]))
            sums = [0.0] * len(texts)
            for s in range(0, len(pieces), batch_size):
                some = pieces[s:s + batch_size]
                emb = encode([p for _, p in some])
                for (i, p), vec in zip(some, emb, strict=True):
                    sums[i] = sums[i] + np.asarray(vec, dtype=np.float64) * (len(p) / len(texts[i]) if p else 1.0)
            vecs = [v.astype(np.float32).tolist() for v in sums]
            yield pdf.assign(**{out: vecs})

    return df.mapInPandas(run, schema)


def class_tfidf(assign: DataFrame, topic: str, toks: Column, top_n: int = 10) -> DataFrame:
    """Class-based TF-IDF: each topic's documents form one class document.

    weight = tf(t, c) / words(c) * ln(1 + A / f(t)), with A the mean words per
    class and f(t) the count of t over all classes. Returns the top_n terms
    per topic.
    """
    counts = assign.select(F.col(topic), F.explode(toks).alias("term")).groupBy(topic, "term").agg(
        F.count(F.lit(1)).alias("tf"))
    per_class = counts.groupBy(topic).agg(F.sum("tf").alias("_words"))
    avg_words = per_class.agg(F.avg("_words")).first()[0] or 0.0
    f_t = counts.groupBy("term").agg(F.sum("tf").alias("_f"))
    w = (counts.join(per_class, topic).join(f_t, "term")
         .withColumn("weight", F.col("tf") / F.col("_words") * F.log(1 + F.lit(avg_words) / F.col("_f"))))
    win = Window.partitionBy(topic).orderBy(F.col("weight").desc(), F.col("term"))
    return (w.withColumn("rank", F.row_number().over(win).cast("int")).where(F.col("rank") <= top_n)
            .select(topic, "rank", "term", "weight"))


def mean_pool(vectors: Column, mask: Column, dim: int) -> Column:
    """Masked mean of per-token vectors, the divisor clamped at 1e-9.

    ``vectors`` is array<array<double>> (one vector per token) and ``mask``
    array<int> (1 for real tokens, 0 for padding).
    """
    zero = F.array_repeat(F.lit(0.0), dim)
    pairs = F.arrays_zip(vectors.alias("v"), mask.alias("m"))
    total = F.aggregate(pairs, zero, lambda acc, x: F.zip_with(acc, x["v"], lambda a, b: a + b * x["m"]))
    count = F.aggregate(mask, F.lit(0.0), lambda a, m: a + m)
    return F.transform(total, lambda t: t / F.greatest(count, F.lit(1e-9)))


def vector_to_json(vec: Column) -> Column:
    return F.to_json(vec)


def vector_from_json(text: Column) -> Column:
    return F.from_json(text, "array<double>")

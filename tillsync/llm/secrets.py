"""Credentials in documents: candidates by shape, judged by a random forest.

Strings that look like keys are often digests, numbers or ids.  The forest
learns from labelled findings to tell them apart by their length and
characters, the known words in them, where they stand and what is next to them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.llm.quality import split_words
from tillsync.llm.staging import let

SHAPE = "[A-Za-z0-9+/_=-]{16,}"
NAMED = "^(.*[^=])=+([^=].{15,})$"
# Words found in names, paths and placeholders, hardly ever in random strings.
DICTIONARY = ("access api app auth bearer client commit config data demo dummy example file hash http image index key "
              "login master name null page password path private public sample secret service session sha string "
              "table test token user value version").split()
NUMBERS = ["length", "digits", "capitals", "transitions", "distinct_chars", "known"]
TEXTS = ["before", "second_before", "after", "path"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """All strings of 16 or more key characters with a digit among them, one row each.

    ``doc_id``, ``word_no``, ``found``, the ``path`` column's value, and the
    neighbouring words without case and punctuation.  A word without blanks,
    such as an address or compact JSON, may hold several; the name next before
    each of them in the word counts as its neighbour.  Null texts hold none.
    """
    bare = lambda w: F.regexp_replace(F.lower(F.coalesce(w, F.lit(""))), "[^a-z]+", "")

    def near(words, i, run, text_before):
        named = F.regexp_extract(run, NAMED, 2).rlike("[0-9]")  # as in key=... without quotes
        inside = F.concat(text_before, F.when(named, F.regexp_extract(run, NAMED, 1)).otherwise(""))
        name = bare(F.regexp_extract(inside, "([A-Za-z][A-Za-z_-]*)[^A-Za-z]*$", 1))
        return F.struct(
            i.alias("word_no"), F.when(named, F.regexp_extract(run, NAMED, 2)).otherwise(run).alias("found"),
            F.when(name != "", name).otherwise(bare(F.get(words, i - 1))).alias("before"),
            bare(F.get(words, i - 2)).alias("second_before"), bare(F.get(words, i + 1)).alias("after"))

    def inside_word(words, w, i):
        between = F.split(w, SHAPE, -1)
        runs = F.transform(F.regexp_extract_all(w, F.lit(SHAPE), F.lit(0)), lambda run, n: F.struct(run.alias("run"), n.alias("n")))
        return let(between, lambda texts: F.transform(
            F.filter(runs, lambda x: x["run"].rlike("[0-9]")), lambda x: near(words, i, x["run"], F.get(texts, x["n"]))))

    found = let(split_words(F.col("text")), lambda words: F.flatten(F.filter(
        F.transform(words, lambda w, i: F.when((F.length(w) >= 16) & w.rlike("[0-9]"), inside_word(words, w, i))),
        lambda x: x.isNotNull())))
    return docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                       F.explode(found).alias("c")).select("doc_id", "path", "c.*")


def described(findings: DataFrame) -> DataFrame:
    """Findings with what the forest looks at."""
    share = lambda pattern: F.regexp_count("found", F.lit(pattern)) / F.length("found")
    known = F.length(F.regexp_replace(F.lower("found"), "|".join(DICTIONARY), ""))
    return findings.withColumns({
        "length": F.length("found").cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "transitions": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "distinct_chars": F.size(F.array_distinct(F.split("found", ""))) / F.length("found"),
        "known": 1 - known / F.length("found")})


def trained(labelled: DataFrame, most_rows: int = 100_000, trees: int = 30, depth: int = 8) -> PipelineModel | None:
    """Fit the forest on findings with a ``label`` (1 a credential, 0 not).

    At most ``most_rows`` of them are used, chosen by a hash of the finding.
    Without findings of both labels there is nothing to learn, and no model.
    """
    rows = labelled.filter("label is not null").orderBy(F.xxhash64("found", "before", "doc_id")).limit(most_rows)
    if rows.select("label").distinct().count() < 2:
        return None
    words = FeatureHasher(inputCols=TEXTS, outputCol="words", numFeatures=512)
    everything = VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.3", seed=7)
    return Pipeline(stages=[words, everything, forest]).fit(described(rows))


def judged_findings(findings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """All findings with the forest's ``probability`` of being a credential, and ``is_secret``.

    Both are null without a model.
    """
    if model is None:
        return findings.withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")})
    scored = model.transform(described(findings)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(*findings.columns, "probability", (F.col("prediction") == 1).alias("is_secret"))

"""Text quality scores from a factorisation machine.

Inputs are hashed words and structure statistics of the text.  The machine learns a weight
for each input and, through a short vector per input, for each pair of inputs.  The sum over
all pairs needs no loop over pairs: it is half of (sum of vectors) squared minus the sum of
squared vectors, so a text is scored in time proportional to its distinct words.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import id_crc32, stage

#: Rows of this fold (crc32 of the id, modulo 4) are never learned from.
FOLDS, HELD_OUT_FOLD = 4, 2
#: Texts with at least this score are of good quality.
GOOD_SCORE = 0.7
#: About so many labelled rows are learned from; where there are more, a hash of the id chooses.
TRAINING_ROWS = 8_000
HASHED_WORDS = 1 << 10
_STATISTICS = ["upper", "symbols", "digits", "new_words", "new_lines", "word_length", "length"]


def _features(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds ``features``; every input lies between 0 and 1."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines = F.split(text, r"[\x20\x09-\x0D]+"), F.split(text, "\n")
    length = F.length(text) + 1
    share = {
        "upper": F.regexp_count(text, F.lit("[A-Z]")) / length,
        "symbols": F.regexp_count(text, F.lit(r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]")) / length,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / length,
        "new_words": F.size(F.array_distinct("words")) / F.size("words"),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "word_length": F.least(F.lit(1.0), length / F.size("words") / 40),
        "length": F.least(F.lit(1.0), F.log10(length) / 6),
    }
    steps = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS, binary=True),
        Normalizer(inputCol="counts", outputCol="hashed", p=2.0),
        VectorAssembler(inputCols=["hashed", *_STATISTICS], outputCol="features"),
    ]
    return PipelineModel(steps).transform(docs.withColumn("words", words).withColumns(share))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """A quality score for every row of ``docs``, learned from ``labels`` (the id, quality 0 or 1).

    NULL texts score as empty ones, and rows with a NULL id are scored but never learned from.  Where
    the labels don't show both classes, every text gets the share of good ones, or 0.5 without labels.

    Returns the columns in ``carry`` (by default the id) as struct ``row``, then ``held_out``,
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``GOOD_SCORE`` on).
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label")).where("id is not null and label in (0, 1)")
    known = known.where(id_crc32("id", FOLDS) != HELD_OUT_FOLD)
    counts = {label: n for label, n in known.groupBy("label").count().collect()}
    scored = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or [id_col])).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held_out = F.coalesce(id_crc32("id", FOLDS) == HELD_OUT_FOLD, F.lit(False))
    if len(counts) < 2:
        score = F.lit(float(next(iter(counts), 0.5)))
    else:
        steps = 1 << 20
        chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(steps)) < steps * training_rows / sum(counts.values()))
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        inputs = _features(texts.join(F.broadcast(chosen), "id"), "text").select("features", "label")
        # Every step of the fit reads these rows, so they are computed once and spread over all cores.
        training = stage(inputs.repartition(docs.sparkSession.sparkContext.defaultParallelism), "quality-training")
        model = FMClassifier(labelCol="label", factorSize=4, maxIter=50, stepSize=0.1, regParam=1e-5, seed=7).fit(training)
        scored = model.transform(_features(scored, "text"))
        score = vector_to_array("probability")[1]
    return scored.select("row", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` predicted to be of good quality, with their columns unchanged."""
    return score_quality(docs, labels, id_col, text_col, carry=docs.columns).where("predicted = 1").select("row.*")
